"""Store changes that a stop can't leave half done.

A change first writes all rows that its partitions will hold, then a record of those partitions,
and only then replaces them. If it stops before the record is complete, the store is untouched;
if it stops later, ``finish_changes`` applies the record again from the written rows. Jobs that
change the store call it first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.session import delete_folder, path_exists, subfolders
from termvault.sources.store import ServingStore
from termvault.spec import KEY, TARGETS, TargetSpec

RECORD_SCHEMA = "target string, versao string, tabela string, has_rows boolean"


class StoreChange:
    """One change of the store, kept in a folder of its own below the store until it is done."""

    def __init__(self, spark: SparkSession, store: ServingStore):
        self.spark = spark
        self.store = store
        self.folder = f"{store.root}/_changes/{uuid.uuid4().hex}"
        self.recorded = False

    def table(self, spec: TargetSpec, rows: DataFrame) -> DataFrame:
        """Write the rows that the target's changed partitions are taken from; read them back."""
        path = f"{self.folder}/{spec.name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def apply(self, partitions: Iterable[tuple[str, str, str, bool]]) -> None:
        """Replace (target, versao, tabela, has_rows) partitions; those without rows are cleared."""
        record = self.spark.createDataFrame(sorted(partitions), RECORD_SCHEMA)
        record.write.parquet(f"{self.folder}/record")
        self.recorded = True
        _replace(self.spark, self.store, self.folder)
        # The record goes first: without it, rows that are only partly deleted are never applied.
        delete_folder(self.spark, f"{self.folder}/record")
        delete_folder(self.spark, self.folder)

    def __enter__(self) -> StoreChange:
        return self

    def __exit__(self, *exc) -> None:
        if not self.recorded:
            delete_folder(self.spark, self.folder)


def _replace(spark: SparkSession, store: ServingStore, folder: str) -> None:
    record = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/record")
    partitions = [tuple(r) for r in record.collect()]
    for spec in TARGETS:
        own = [(v, t, has_rows) for name, v, t, has_rows in partitions if name == spec.name]
        filled = [(v, t) for v, t, has_rows in own if has_rows]
        dataset = store.dataset(spec)
        if filled:
            wanted = spark.createDataFrame(filled, "versao string, tabela string")
            rows = spark.read.parquet(f"{folder}/{spec.name}").join(
                F.broadcast(wanted), ["versao", "tabela"], "left_semi"
            )
            dataset.replace_partitions(rows, rebalance=True)
        dataset.clear_partitions([(v, t) for v, t, has_rows in own if not has_rows])


def finish_changes(spark: SparkSession, store: ServingStore) -> int:
    """Apply the changes that stopped after their record was complete; return their number.

    Their folders stay, marked as done.
    """
    finished = 0
    for folder in subfolders(spark, f"{store.root}/_changes"):
        recorded = path_exists(spark, f"{folder}/record/_SUCCESS")
        if recorded and not path_exists(spark, f"{folder}/done/_SUCCESS"):
            _replace(spark, store, folder)
            spark.range(1).write.mode("overwrite").parquet(f"{folder}/done")
            finished += 1
    return finished


def recover_stopped_write(spark: SparkSession, store: ServingStore) -> DataFrame:
    """Make the store whole after a load or a deletion was stopped; return its keys and hashes.

    Needs only the store: what the stopped write left beside it holds all rows of the partitions
    it was replacing. A write stopped before it began to replace them has changed nothing, and
    nothing is recovered. Stopped itself, recovery can be run again, and a whole store stays as
    it is. Returns ``target, versao, tabela, codigo, row_hash`` of every stored row.
    """
    finish_changes(spark, store)
    parts = [
        store.read(spec).select(F.lit(spec.name).alias("target"), *KEY, "row_hash") for spec in TARGETS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
