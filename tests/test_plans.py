from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termvault.operators.merge import merge_by_hash, merge_counts
from termvault.plans import maintenance, release
from termvault.sources.staging import Staging
from termvault.sources.store import ServingStore
from termvault.sources.tables import StoreTables
from termvault.spec import CORE, MEDICAMENTO, OPME
from tests.builders import CORE_HEADER, LandingBuilder, core_sheet, rows_of

V = "202601"
D = "2012-10-10"

def _empty_store(spark, root):
    tables = StoreTables(*(spark.createDataFrame([], s.schema) for s in (CORE, MEDICAMENTO, OPME)))
    return ServingStore(spark, f"{root}/store").seed(tables)

def _core_rows(spark, rows):
    return spark.createDataFrame(
        [(v, t, c, termo, None, None, None, None, h) for v, t, c, termo, h in rows], CORE.schema
    )

def test_merge_scenarios(spark, workdir):
    store = _empty_store(spark, workdir)

    def load(rows):
        merged = release.merge_into_store(spark, store, CORE, _core_rows(spark, rows), [V])
        c = merge_counts(merged, CORE).collect()
        return tuple(sum(r[k] for r in c) for k in ("inserted", "updated", "unchanged"))

    gauze, tape = (V, "41", "g7", "Gaze", "g1"), (V, "41", "t2", "Fita", "t1")
    assert load([gauze, tape]) == (2, 0, 0)
    # One changed hash, one equal hash whose text differs: only the first row is overwritten.
    assert load([(*gauze[:3], "Gaze dupla", "g2"), (*tape[:3], " Fita ", "t1")]) == (0, 1, 1)
    assert rows_of(store.read(CORE), "termo", "row_hash") == [("Fita", "t1"), ("Gaze dupla", "g2")]
    # A row that the source leaves out stays stored and isn't counted.
    assert load([(V, "41", "n1", "Nova", "n")]) == (1, 0, 0)
    assert store.read(CORE).count() == 3


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    stored=st.dictionaries(st.sampled_from(["01", "02", "03", "04", " 01"]), st.sampled_from(["a", "b"]), max_size=5),
    incoming=st.dictionaries(st.sampled_from(["01", "02", "03", "05", "01 "]), st.sampled_from(["a", "b", "c"]), max_size=5),
    parts=st.integers(min_value=1, max_value=5),
)
def test_merge_laws(spark, stored, incoming, parts):
    target = _core_rows(spark, [(V, "18", k, "T", h) for k, h in stored.items()])
    source = _core_rows(spark, [(V, "18", k, "T", h) for k, h in incoming.items()]).repartition(parts)
    merged = merge_by_hash(source, target, CORE, [V])
    counts = merge_counts(merged, CORE).collect()
    total = sum(r["inserted"] + r["updated"] + r["unchanged"] for r in counts)
    assert total == len(incoming)
    after = merged.drop("status")
    again = merge_counts(merge_by_hash(source, after, CORE, [V]), CORE).collect()
    assert sum(r["inserted"] + r["updated"] for r in again) == 0
    assert after.count() == len(set(stored) | set(incoming))

def _landed(b, versao=V, edition=1):
    """A made-up release: table 41 and drugs in one workbook, devices in three, one of them large.

    A second edition renames every other code of table 41 and lacks the last device workbook.
    """
    fees = [[f"h{i:02}", f"Taxa {i}, edição {edition if i % 2 else 1}", D] for i in range(12)]
    drugs = [[f"{i}", f"Xarope {i}", D, None, None, f"{i} ml"] for i in (5, 50, 500)]
    b.file(versao, f"{versao}/Demais terminologias.xlsx", [
        ("Tab 41", core_sheet(fees)), ("Tab 20", core_sheet(drugs, [*CORE_HEADER, "Apresentação"]))])
    for part, size in enumerate([30, 2, 1][: 4 - edition]):
        devices = [[f"{part}.{i}", f"Placa {i}", D, None, None, f"mod {i}", "Oficina"] for i in range(size)]
        b.file(versao, f"{versao}/lote {part}/TUSS 19.xlsx", [
            (f"Lote {part}", core_sheet(devices, [*CORE_HEADER, "Modelo", "Fabricante"]))])

def _report(df):
    return {r["target"]: (r["inserted"], r["updated"], r["unchanged"]) for r in df.collect()}

def test_run_release_counts_and_idempotent_rerun(spark, workdir):
    b = LandingBuilder()
    _landed(b)
    landing = b.build(spark)
    staging, store = Staging(spark, f"{workdir}/staging"), _empty_store(spark, workdir)
    first = _report(release.run_release(spark, landing, staging, store, V))
    assert first == {"termo": (48, 0, 0), "medicamento": (3, 0, 0), "opme": (33, 0, 0)}
    stored_before = rows_of(store.read(CORE))
    second = _report(release.run_release(spark, landing, staging, store, V))
    assert second == {"termo": (0, 0, 48), "medicamento": (0, 0, 3), "opme": (0, 0, 33)}
    assert rows_of(store.read(CORE)) == stored_before
    scan = rows_of(staging.scan(V), "target", "tabela")
    assert Counter(scan) == {("termo", "41"): 12, ("termo", "20"): 3, ("termo", "19"): 33, ("medicamento", "20"): 3, ("opme", "19"): 33}

def test_extension_absent_reports_zeros(spark, workdir):
    b = LandingBuilder()
    b.file(V, f"{V}/TUSS 18 - x.xlsx", [("Tab 18", core_sheet([["r1", "A", D, None, None]]))])
    landing = b.build(spark)
    staging, store = Staging(spark, f"{workdir}/staging"), _empty_store(spark, workdir)
    rep = _report(release.run_release(spark, landing, staging, store, V))
    assert rep == {"termo": (1, 0, 0), "medicamento": (0, 0, 0), "opme": (0, 0, 0)}
    never = _report(release.load_release(spark, staging, store, "209912"))
    assert never == {"termo": (0, 0, 0), "medicamento": (0, 0, 0), "opme": (0, 0, 0)}

def test_validation_failure_writes_nothing(spark, workdir):
    b = LandingBuilder()
    b.file(V, f"{V}/TUSS 18 - x.xlsx", [("Tab 18", core_sheet([
        ["r1", "A", D, None, None], ["r1", "A", D, None, None], ["Nota: rodapé"]]))])
    landing = b.build(spark)
    staging, store = Staging(spark, f"{workdir}/staging"), _empty_store(spark, workdir)
    with pytest.raises(release.ValidationError):
        release.run_release(spark, landing, staging, store, V)
    assert staging.scan(V).count() == 0
    assert store.read(CORE).count() == 0

def test_extraction_error_raises(spark, workdir):
    b = LandingBuilder()
    b.file(V, f"{V}/TUSS 18 - x.xlsx", [("Tab 18", [(0, ["sem cabeçalho"])])])
    landing = b.build(spark)
    with pytest.raises(release.ExtractionError):
        release.extract_release(spark, landing, Staging(spark, f"{workdir}/s"), V)
    with pytest.raises(release.ExtractionError):
        release.extract_release(spark, landing, Staging(spark, f"{workdir}/s"), "209901")

def test_republication_updates_and_retains(spark, workdir):
    b1, b2 = LandingBuilder(), LandingBuilder()
    _landed(b1)
    _landed(b2, edition=2)
    staging, store = Staging(spark, f"{workdir}/staging"), _empty_store(spark, workdir)
    release.run_release(spark, b1.build(spark), staging, store, V)
    rep = _report(release.run_release(spark, b2.build(spark), staging, store, V))
    assert rep == {"termo": (0, 6, 41), "medicamento": (0, 0, 3), "opme": (0, 0, 32)}
    assert ("h03", "Taxa 3, edição 2") in rows_of(store.read(CORE), "codigo", "termo")
    assert ("2.0",) in rows_of(store.read(OPME), "codigo")  # left out by the second edition

def test_backfill_is_order_independent(spark, workdir):
    b = LandingBuilder()
    _landed(b, "202601")
    _landed(b, "202604", edition=2)
    landing = b.build(spark)
    results = []
    for i, order in enumerate((["202601", "202604"], ["202604", "202601", "202604"])):
        root = f"{workdir}/{i}"
        store = _empty_store(spark, root)
        rep = release.backfill_releases(spark, landing, Staging(spark, f"{root}/staging"), store, order)
        results.append((rows_of(rep), rows_of(store.read(CORE)), rows_of(store.read(OPME))))
    assert results[0] == results[1]
    assert len(results[0][0]) == 6

def test_staging_sinks(spark, workdir):
    staging = Staging(spark, f"{workdir}/staging")
    rows = _core_rows(spark, [(V, "063", "001", "G", "h"), (V, "063", "001", "G", "h"), (V, "18", "1", "A", "h")])
    staging.write_core(rows)
    staging.write_core(rows.where(F.col("tabela") == "063"))
    back = rows_of(staging.read(CORE, [V]), "tabela", "codigo")
    assert back == [("063", "001"), ("063", "001"), ("18", "1")]
    ext = spark.createDataFrame([(V, "20", "9", "C", None, None, "h")], MEDICAMENTO.schema)
    staging.write_extension(MEDICAMENTO, ext, [V])
    staging.write_extension(MEDICAMENTO, ext, [V])
    assert staging.read(MEDICAMENTO, [V]).count() == 1
    staging.write_extension(MEDICAMENTO, ext.limit(0), [V])
    assert staging.read(MEDICAMENTO, [V]).count() == 0

def test_cascade_delete(spark, workdir):
    b = LandingBuilder()
    _landed(b)
    staging, store = Staging(spark, f"{workdir}/staging"), _empty_store(spark, workdir)
    release.run_release(spark, b.build(spark), staging, store, V)
    requests = spark.createDataFrame(
        [(V, "19", "2.0"), (V, "19", "2.0"), *((V, "20", c) for c in ("5", "50", "500")), (V, "99", "nada")],
        "versao string, tabela string, codigo string",
    )
    deleted = rows_of(maintenance.cascade_delete(spark, store, requests))
    drugs = [(target, V, "20", c) for target in ("medicamento", "termo") for c in ("5", "50", "500")]
    assert sorted(deleted) == sorted([("opme", V, "19", "2.0"), ("termo", V, "19", "2.0"), *drugs])
    assert ("2.0",) not in rows_of(store.read(OPME), "codigo") and store.read(MEDICAMENTO).count() == 0
    assert {r["tabela"] for r in store.read(CORE).collect()} == {"19", "41"}
    assert store.read(CORE).count() == 44

def test_resume_after_partial_write_equals_one_load(spark, workdir):
    b = LandingBuilder()
    _landed(b)
    landing = b.build(spark)
    clean = _empty_store(spark, f"{workdir}/clean")
    release.run_release(spark, landing, Staging(spark, f"{workdir}/clean/staging"), clean, V)

    staging = Staging(spark, f"{workdir}/partial/staging")
    partial = _empty_store(spark, f"{workdir}/partial")
    release.extract_release(spark, landing, staging, V)
    merged = merge_by_hash(staging.read(CORE, [V]), partial.read(CORE), CORE, [V])
    partial.dataset(CORE).replace_partitions(merged.where(F.col("tabela") == "41").drop("status"))
    release.load_release(spark, staging, partial, V)
    assert rows_of(release.stored_release_rows(partial, V)) == rows_of(release.stored_release_rows(clean, V))
