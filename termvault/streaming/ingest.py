"""Ingest releases as their files land, keeping the serving store current.

The landing listing (one row per file: ``file_id, versao, rel_path, file_name, size_bytes,
modified_at``) is read as a file stream from a folder where new listing files appear. Files
are taken in landing order; consecutive files of one label form one *landing*. A landing is
handled, as ``run_release`` over every file landed so far, once a file of another label lands
or the stream is drained, so a label is never loaded from half of its files. A later landing
of the same label (a republication) handles the label again over the store.

Exactly-once across restarts: the stream's checkpoint tracks consumed files; each micro-batch
records the outcome of each landing it closes (keyed by batch id and position) *before* the
store is written, and the still-open landing is recorded per batch. A re-executed batch reuses
recorded outcomes and only reapplies the idempotent load, so no handling is repeated or lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termvault.plans.release import ExtractionError, ValidationError, run_release
from termvault.sources.staging import Staging
from termvault.sources.store import ServingStore
from termvault.sources.tables import Landing

LISTING_SCHEMA = (
    "file_id bigint, versao string, rel_path string, file_name string, "
    "size_bytes bigint, modified_at timestamp_ntz"
)
OUTCOME_SCHEMA = (
    "batch_id bigint, seq bigint, versao string, status string, "
    "inserted bigint, updated bigint, unchanged bigint"
)
# Position under which a drained stream's last landing is recorded, after the batch's own.
FLUSH_SEQ = 1 << 30
OPEN_SCHEMA = "batch_id bigint, versao string, first_landed timestamp_ntz, last_landed timestamp_ntz"


class ReleaseIngest:
    """Stateful handler of landing runs; its state lives in ``state_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        listing_dir: str,
        workbook_sheets: DataFrame,
        sheet_rows: DataFrame,
        staging: Staging,
        store: ServingStore,
        state_dir: str,
    ):
        self.spark = spark
        self.listing_dir = listing_dir
        self.workbook_sheets = workbook_sheets
        self.sheet_rows = sheet_rows
        self.staging = staging
        self.store = store
        self.state_dir = state_dir.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.state_dir}/{name}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def outcomes(self) -> DataFrame:
        return self._read("outcomes", OUTCOME_SCHEMA)

    def _open_landing(self, before_batch: int):
        rows = (
            self._read("open", OPEN_SCHEMA)
            .where(F.col("batch_id") < before_batch)
            .orderBy(F.desc("batch_id"))
            .limit(1)
            .collect()
        )
        return rows[0] if rows and rows[0]["versao"] is not None else None

    def _record_open(self, batch_id: int, run) -> None:
        row = [(batch_id, run["versao"], run["first_landed"], run["last_landed"])] if run else [
            (batch_id, None, None, None)
        ]
        (
            self.spark.createDataFrame(row, OPEN_SCHEMA)
            .write.mode("overwrite")
            .parquet(f"{self.state_dir}/open/batch={batch_id}")
        )

    def _landing_until(self, last_landed) -> Landing:
        """Files landed up to ``last_landed``; a path landed again replaces its earlier file."""
        latest = Window.partitionBy("rel_path").orderBy(F.desc("modified_at"), F.desc("file_id"))
        listing = (
            self.spark.read.schema(LISTING_SCHEMA)
            .parquet(self.listing_dir)
            .where(F.col("modified_at") <= F.lit(last_landed))
            .withColumn("_n", F.row_number().over(latest))
            .where(F.col("_n") == 1)
            .drop("_n")
        )
        return Landing(listing, self.workbook_sheets, self.sheet_rows)

    def handle(self, batch_id: int, seq: int, versao: str, last_landed) -> None:
        """Run one closed landing, recording its outcome once."""
        recorded = (
            self.outcomes()
            .where((F.col("batch_id") == batch_id) & (F.col("seq") == seq))
            .limit(1)
            .collect()
        )
        path = f"{self.state_dir}/outcomes/batch={batch_id}/seq={seq}"

        def record(report):
            sums = [sum(r[i] for r in report) for i in (2, 3, 4)]
            if not recorded:
                self.spark.createDataFrame(
                    [(batch_id, seq, versao, "loaded", *sums)], OUTCOME_SCHEMA
                ).write.mode("overwrite").parquet(path)

        try:
            run_release(
                self.spark, self._landing_until(last_landed), self.staging, self.store, versao,
                before_write=record,
            )
        except (ExtractionError, ValidationError):
            if not recorded:
                self.spark.createDataFrame(
                    [(batch_id, seq, versao, "failed", None, None, None)], OUTCOME_SCHEMA
                ).write.mode("overwrite").parquet(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Close every landing that a file of another label has ended."""
        w = Window.orderBy("modified_at", "file_id")
        runs = (
            batch.select("versao", "modified_at", "file_id")
            .withColumn("prev", F.lag("versao").over(w))
            .withColumn("start", F.when(F.col("prev").eqNullSafe(F.col("versao")), 0).otherwise(1))
            .withColumn("run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("run", "versao")
            .agg(F.min("modified_at").alias("first_landed"), F.max("modified_at").alias("last_landed"))
            .orderBy("run")
            .collect()
        )
        current = self._open_landing(batch_id)
        seq = 0
        for run in runs:
            if current is not None and current["versao"] == run["versao"]:
                current = {"versao": run["versao"], "first_landed": current["first_landed"],
                           "last_landed": run["last_landed"]}
                continue
            if current is not None:
                self.handle(batch_id, seq, current["versao"], current["last_landed"])
                seq += 1
            current = {"versao": run["versao"], "first_landed": run["first_landed"],
                       "last_landed": run["last_landed"]}
        self._record_open(batch_id, current)

    def flush(self, landed_by: dt.datetime | None = None) -> None:
        """Close the landing still open when the stream has been drained.

        With ``landed_by``, it stays open if its last file landed later than that.

        The outcome is recorded under the last batch, after its own landings, and that batch's
        open landing is then marked closed, so a repeated flush or a stream that later resumes
        neither repeats nor loses the handling.
        """
        latest = self._read("open", OPEN_SCHEMA).agg(F.max("batch_id").alias("b")).collect()[0]["b"]
        if latest is None:
            return
        current = self._open_landing(latest + 1)
        if current is not None and (landed_by is None or current["last_landed"] <= landed_by):
            self.handle(latest, FLUSH_SEQ, current["versao"], current["last_landed"])
            self._record_open(latest, None)

    def results(self) -> DataFrame:
        """``versao, status, inserted, updated, unchanged`` of each label's last handling."""
        o = self.outcomes()
        last = Window.partitionBy("versao").orderBy(F.desc("batch_id"), F.desc("seq"))
        return (
            o.withColumn("n", F.row_number().over(last))
            .where(F.col("n") == 1)
            .select("versao", "status", "inserted", "updated", "unchanged")
        )

    def start(self, checkpoint: str, files_per_batch: int = 8):
        """Start a stream that takes all that has landed and stops."""
        stream = (
            self.spark.readStream.schema(LISTING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(self.listing_dir)
        )
        writer = stream.writeStream.foreachBatch(self.process_batch)
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def ingest_landed(
    spark: SparkSession,
    listing_dir: str,
    workbook_sheets: DataFrame,
    sheet_rows: DataFrame,
    staging: Staging,
    store: ServingStore,
    state_dir: str,
    files_per_batch: int = 8,
    quiet: dt.timedelta | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Take everything landed so far and return each label's outcome.

    The last landing is closed, too. To keep a store current, call this again and again with
    ``quiet``: the last landing then stays open until no file has come for that long, so that
    a release still being copied isn't loaded in part. ``now`` is compared with ``modified_at``
    and defaults to the machine's local time.
    """
    ingest = ReleaseIngest(spark, listing_dir, workbook_sheets, sheet_rows, staging, store, state_dir)
    ingest.start(f"{state_dir.rstrip('/')}/checkpoint", files_per_batch).awaitTermination()
    ingest.flush(None if quiet is None else (now or dt.datetime.now()) - quiet)
    return ingest.results()
