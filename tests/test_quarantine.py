"""Loads that set unsound rows aside, and backfills of whatever can be loaded. Releases are made up."""

import json

import pytest

from termvault.operators.constraints import store_integrity_audit
from termvault.plans import release
from termvault.plans.quarantine import quarantine_release_load
from termvault.sources.staging import Staging
from termvault.spec import CORE, MEDICAMENTO, OPME
from tests.builders import CORE_HEADER, LandingBuilder, core_sheet, rows_of
from tests.test_plans import V, D, _empty_store, _landed

DEVICES = [*CORE_HEADER, "Modelo"]


def _broken(b, versao=V):
    """Devices with a code in two workbooks, one twice in a sheet, and a footnote."""
    first = [["1", "Placa", D, None, None, "m"], ["2", "Pino", D, None, None, "m"], ["Nota: lote novo"]]
    second = [["2", "Pino", D, None, None, "m"], ["3", "Fio", D, None, None, "m"], ["3", "Fio", D, None, None, "n"]]
    for part, rows in enumerate((first, second)):
        b.file(versao, f"{versao}/{part}/TUSS 19.xlsx", [("Lote", core_sheet(rows, DEVICES))])


def test_unsound_rows_are_set_aside_and_the_others_loaded(spark, workdir):
    b = LandingBuilder()
    _broken(b)
    store, aside = _empty_store(spark, workdir), f"{workdir}/aside"
    landing = b.build(spark)
    fates = quarantine_release_load(spark, landing, store, V, aside)
    assert rows_of(fates, "target", "codigo", "fate") == [
        ("opme", "1", "inserted"), *[("opme", "2", "primary_key")] * 2, *[("opme", "3", "primary_key")] * 2,
        ("opme", "Nota: lote novo", "foreign_key"),
        ("termo", "1", "inserted"), *[("termo", "2", "primary_key")] * 2, *[("termo", "3", "primary_key")] * 2,
        ("termo", "Nota: lote novo", "not_null"),
    ]
    assert rows_of(store.read(CORE), "codigo") == rows_of(store.read(OPME), "codigo") == [("1",)]
    kept = spark.read.parquet(aside)
    assert kept.count() == 10
    models = {json.loads(r["content"])["modelo"] for r in kept.where("target = 'opme' and fate = 'primary_key'").collect()}
    assert models == {"m", "n"}
    again = quarantine_release_load(spark, landing, store, V, aside)
    assert again.where("fate in ('inserted', 'updated')").count() == 0
    assert spark.read.parquet(aside).count() == 10
    assert store_integrity_audit(store.tables()).count() == 0


def test_a_sound_release_loads_as_always_and_errors_write_nothing(spark, workdir):
    b = LandingBuilder()
    _landed(b)
    b.file("202699", "202699/TUSS 18.xlsx", [("Tab 18", [(0, ["no header"])])])
    landing = b.build(spark)
    usual, store = _empty_store(spark, f"{workdir}/usual"), _empty_store(spark, workdir)
    release.run_release(spark, landing, Staging(spark, f"{workdir}/staging"), usual, V)
    fates = quarantine_release_load(spark, landing, store, V, f"{workdir}/aside")
    assert {r["fate"] for r in fates.collect()} == {"inserted"}
    for spec in (CORE, MEDICAMENTO, OPME):
        assert rows_of(store.read(spec)) == rows_of(usual.read(spec))
    with pytest.raises(release.ExtractionError):
        quarantine_release_load(spark, landing, store, "202699", f"{workdir}/aside")
    assert [r[0] for r in spark.read.parquet(f"{workdir}/aside").select("versao").distinct().collect()] in ([], [202601])


def test_backfill_leaves_out_what_cannot_be_loaded(spark, workdir):
    b = LandingBuilder()
    _landed(b, "202601")
    _broken(b, "202604")
    b.file("202607", "202607/TUSS 18.xlsx", [("Tab 18", [(0, ["no header"])])])
    _landed(b, "202610", edition=2)
    landing, store = b.build(spark), _empty_store(spark, workdir)
    assert release.loadable_releases(spark, landing, store.read(CORE)) == ["202601", "202610"]
    with pytest.raises(release.ValidationError):
        release.backfill_releases(spark, landing, Staging(spark, f"{workdir}/s"), store, ["202601", "202604"])
    assert store.read(CORE).count() == 0
    report = release.backfill_releases(spark, landing, Staging(spark, f"{workdir}/s"), store)
    assert [r["inserted"] for r in report.where("target = 'termo'").orderBy("versao").collect()] == [48, 47]
