import datetime as dt

from pyspark.sql import functions as F

from termvault.sources.staging import Staging
from termvault.spec import CORE
from termvault.streaming.ingest import ReleaseIngest, ingest_landed
from tests.builders import LandingBuilder, core_sheet
from tests.test_plans import D, _empty_store


def _land(spark, landing, listing_dir, upto=None):
    order = landing.release_files.orderBy("modified_at").collect()
    for r in order[:upto]:
        landing.release_files.where(F.col("file_id") == r["file_id"]).coalesce(1).write.mode(
            "append"
        ).parquet(listing_dir)
    return order


def test_stream_handles_each_landing_once_across_restarts(spark, workdir):
    b = LandingBuilder()
    b.file("202601", "202601/TUSS 18 - a.xlsx", [("Tab 18", core_sheet([["011", "A", D, None, None]]))])
    b.file("202601", "202601/TUSS 22 - a.xlsx", [("Tab 22", core_sheet([["1", "P", D, None, None]]))])
    b.file("202510", "202510/TUSS 18 - a.xlsx", [("Tab 18", core_sheet([["011", "A2", D, None, None]]))])
    b.file("202604", "202604/TUSS 18 - sem.xlsx", [("Tab 18", [(0, ["sem cabeçalho"])])])
    b.file("202601", "202601/TUSS 18 - a.xlsx", [("Tab 18", core_sheet([["011", "A REV", D, None, None]]))])
    landing = b.build(spark)
    listing = f"{workdir}/listing"
    staging, store = Staging(spark, f"{workdir}/staging"), _empty_store(spark, workdir)
    state = f"{workdir}/state"

    _land(spark, landing, listing, upto=3)
    ingest = ReleaseIngest(spark, listing, landing.workbook_sheets, landing.sheet_rows, staging, store, state)
    q = ingest.start(f"{state}/checkpoint", files_per_batch=1)
    q.awaitTermination()
    first = {r["versao"]: r for r in ingest.results().collect()}
    assert first["202601"]["status"] == "loaded" and first["202601"]["inserted"] == 2
    assert "202510" not in first

    order = landing.release_files.orderBy("modified_at").collect()
    for r in order[3:]:
        landing.release_files.where(F.col("file_id") == r["file_id"]).coalesce(1).write.mode("append").parquet(listing)
    final = {r["versao"]: r for r in ingest_landed(
        spark, listing, landing.workbook_sheets, landing.sheet_rows, staging, store, state, files_per_batch=2
    ).collect()}
    assert final["202510"]["status"] == "loaded" and final["202510"]["inserted"] == 1
    assert final["202604"]["status"] == "failed" and final["202604"]["inserted"] is None
    assert final["202601"]["status"] == "loaded"
    assert (final["202601"]["inserted"], final["202601"]["updated"]) == (0, 1)
    stored = {(r["versao"], r["codigo"]): r["termo"] for r in store.read(CORE).collect()}
    assert stored[("202601", "011")] == "A REV" and len(stored) == 3
    assert ingest.outcomes().where(F.col("versao") == "202601").count() == 2

    before = ingest.outcomes().count()
    ReleaseIngest(spark, listing, landing.workbook_sheets, landing.sheet_rows, staging, store, state).flush()
    assert ingest.outcomes().count() == before


def test_newest_release_loads_once_after_a_quiet_time(spark, workdir):
    b = LandingBuilder()
    b.file("202601", "202601/TUSS 18 - a.xlsx", [("Tab 18", core_sheet([["7", "Sala", D, None, None]]))])
    landing = b.build(spark)
    _land(spark, landing, f"{workdir}/listing")
    landed = landing.release_files.first()["modified_at"]
    store = _empty_store(spark, workdir)

    def outcomes(minutes):
        found = ingest_landed(
            spark, f"{workdir}/listing", landing.workbook_sheets, landing.sheet_rows,
            Staging(spark, f"{workdir}/staging"), store, f"{workdir}/state",
            quiet=dt.timedelta(minutes=10), now=landed + dt.timedelta(minutes=minutes),
        )
        return [tuple(r) for r in found.collect()]

    assert outcomes(9) == []
    assert outcomes(10) == [("202601", "loaded", 1, 0, 0)]
    assert outcomes(60) == [("202601", "loaded", 1, 0, 0)]
