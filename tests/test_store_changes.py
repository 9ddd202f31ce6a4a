"""Loads and deletions that check all they write and survive a stop at any step."""

import pytest

from termvault.operators import normalize as nrm
from termvault.operators.constraints import ValidationError
from termvault.operators.sheets import SheetLayout
from termvault.plans import maintenance, release
from termvault.plans.changes import recover_stopped_write
from termvault.sources.datasets import PartitionedDataset
from termvault.sources.staging import Staging
from termvault.sources.store import ServingStore
from termvault.sources.tables import StoreTables
from termvault.spec import CORE, MEDICAMENTO, OPME
from tests.builders import CORE_HEADER, LandingBuilder, core_sheet, rows_of

V = "202602"


def _store(spark, root, core=(), opme=()):
    rows = [(V, "19", c, f"Item {c}", None, None, None, None, h) for c, h in core]
    devices = [(V, "19", c, "M", None, None, None, None, "x") for c in opme]
    return ServingStore(spark, f"{root}/store").seed(
        StoreTables(
            spark.createDataFrame(rows, CORE.schema),
            spark.createDataFrame([], MEDICAMENTO.schema),
            spark.createDataFrame(devices, OPME.schema),
        )
    )


def _stop_at(monkeypatch, call):
    """Make the given replacement of partitions fail, as if the job was stopped there."""
    replace, calls = PartitionedDataset.replace_partitions, []

    def stopped(self, *args, **kwargs):
        calls.append(self.path)
        if len(calls) == call:
            raise RuntimeError("stopped")
        return replace(self, *args, **kwargs)

    monkeypatch.setattr(PartitionedDataset, "replace_partitions", stopped)


def test_rows_staged_earlier_are_validated(spark, workdir):
    b = LandingBuilder()
    b.file(V, f"{V}/TUSS 41 - quartos.xlsx", [("Tab 41", core_sheet([["7", "Quarto", None, None, None]]))])
    staging, store = Staging(spark, f"{workdir}/staging"), _store(spark, workdir)
    left = [(V, "24", "5", name, None, None, None, None, "h") for name in ("Sala", "Sala")]
    staging.write_core(spark.createDataFrame(left, CORE.schema))
    with pytest.raises(ValidationError):
        release.run_release(spark, b.build(spark), staging, store, V)
    assert rows_of(staging.scan(V), "tabela") == [("24",), ("24",)]
    assert store.read(CORE).count() == 0


def test_canonical_labels_keep_their_values(spark):
    b = LandingBuilder()
    header = ["Código do Termo", "termo", *CORE_HEADER[2:], "descricao"]
    b.file(V, f"{V}/TUSS 41 - quartos.xlsx", [("Tab 41", core_sheet([["7", "Quarto", None, None, None, "Duplo"]], header))])
    row = nrm.normalize_core(SheetLayout(b.build(spark))).first()
    assert (row["termo"], row["descricao"]) == ("Quarto", "Duplo")


def test_merge_refuses_repeated_keys(spark, workdir):
    store = _store(spark, workdir, [("1", "a")])
    twice = spark.createDataFrame([(V, "19", "2", "B", None, None, None, None, h) for h in "bc"], CORE.schema)
    with pytest.raises(ValidationError):
        release.merge_into_store(spark, store, CORE, twice, [V])
    assert rows_of(store.read(CORE), "codigo") == [("1",)]


def test_stopped_load_is_finished_with_retained_rows(spark, workdir, monkeypatch):
    store = _store(spark, workdir, [("1", "kept"), ("2", "old")], ["1"])
    staging = Staging(spark, f"{workdir}/staging")
    staging.write_core(spark.createDataFrame([(V, "19", "2", "New", None, None, None, None, "new")], CORE.schema))
    with monkeypatch.context() as m:
        _stop_at(m, 1)
        with pytest.raises(RuntimeError):
            release.load_release(spark, staging, store, V)
    # The partition's old files may be gone by now; the recorded rows replace them.
    store.dataset(CORE).clear_partitions([(V, "19")])
    release.load_release(spark, staging, store, V)
    assert rows_of(store.read(CORE), "codigo", "row_hash") == [("1", "kept"), ("2", "new")]


@pytest.mark.parametrize("step", [1, 2])
def test_stopped_deletion_leaves_no_orphans(spark, workdir, monkeypatch, step):
    store = _store(spark, workdir, [("1", "a"), ("2", "b")], ["1", "2"])
    requests = spark.createDataFrame([(V, "19", "1")], "versao string, tabela string, codigo string")
    with monkeypatch.context() as m:
        _stop_at(m, step)
        with pytest.raises(RuntimeError):
            maintenance.cascade_delete(spark, store, requests)
    maintenance.cascade_delete(spark, store, requests)
    assert rows_of(store.read(CORE), "codigo") == rows_of(store.read(OPME), "codigo") == [("2",)]


@pytest.mark.parametrize("step", [1, 2])
def test_recovery_needs_only_the_store_and_can_stop_itself(spark, workdir, monkeypatch, step):
    store = _store(spark, workdir, [("1", "a"), ("2", "b")], ["1", "2"])
    requests = spark.createDataFrame([(V, "19", "1")], "versao string, tabela string, codigo string")
    for stop in (lambda: maintenance.cascade_delete(spark, store, requests), lambda: recover_stopped_write(spark, store)):
        with monkeypatch.context() as m:
            _stop_at(m, step)
            with pytest.raises(RuntimeError):
                stop()
    whole = [("opme", V, "19", "2", "x"), ("termo", V, "19", "2", "b")]
    assert rows_of(recover_stopped_write(spark, store)) == whole
    with monkeypatch.context() as m:
        _stop_at(m, 1)  # a whole store is not written again
        assert rows_of(recover_stopped_write(spark, store)) == whole
