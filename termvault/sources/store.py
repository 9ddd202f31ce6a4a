"""The serving store: three Parquet datasets partitioned by ``versao`` and ``tabela``.

Releases coexist in the store; the key of every table is (versao, tabela, codigo). A merge
rewrites only the partitions where a row was inserted or updated, so an identical reload writes
nothing and other releases are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termvault.sources.datasets import PartitionedDataset
from termvault.sources.tables import StoreTables
from termvault.spec import TARGETS, TargetSpec, target


class ServingStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def dataset(self, spec: TargetSpec | str) -> PartitionedDataset:
        spec = target(spec) if isinstance(spec, str) else spec
        return PartitionedDataset(
            self.spark, f"{self.root}/{spec.name}", spec.schema, ("versao", "tabela"), ("codigo",)
        )

    def read(self, spec: TargetSpec | str) -> DataFrame:
        return self.dataset(spec).read()

    def tables(self) -> StoreTables:
        return StoreTables(*(self.read(spec) for spec in TARGETS))

    def seed(self, tables: StoreTables) -> ServingStore:
        """Create the store from existing tables (for example an export of a database)."""
        for spec in TARGETS:
            self.dataset(spec).write_all(tables.get(spec.name))
        return self
