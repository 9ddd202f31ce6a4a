"""Partitioned Parquet datasets with per-partition replacement.

Writes use dynamic partition overwrite, so only the partitions present in the written rows are
replaced and every other partition keeps its files. A partition that must become empty is
overwritten with an empty frame, because a dynamic overwrite with no rows leaves the old
partition in place. Reads always pass the full schema, so partition values such as ``063``
stay text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Characters Spark escapes as %XX in partition directory names.
_PATH_ESCAPES = frozenset(
    [chr(c) for c in range(0x01, 0x20)]
    + ['"', "#", "%", "'", "*", "/", ":", "=", "?", "\\", "\x7f", "{", "[", "]", "^"]
)


def escape_partition_value(value: str) -> str:
    return "".join(f"%{ord(ch):02X}" if ch in _PATH_ESCAPES else ch for ch in value)


class PartitionedDataset:
    """A Parquet dataset at ``path`` partitioned by ``partition_cols``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_cols: Sequence[str],
        sort_cols: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_cols = tuple(partition_cols)
        self.sort_cols = tuple(sort_cols)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.partition_cols]

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows, columns in schema order; a dataset never written reads as empty."""
        try:
            df = self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.empty()
            raise
        return df.select(*self.columns)

    def _rebalanced(self, out: DataFrame) -> DataFrame:
        """Group rows by output partition before writing, when adaptive execution can split
        a partition holding most rows and merge small ones; without it the hint would put a
        whole large partition in one task, so rows stay where they are."""
        if self.spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
            return out.hint("rebalance", *self.partition_cols)
        return out

    def replace_partitions(self, df: DataFrame, rebalance: bool = False) -> None:
        """Replace exactly the partitions that ``df`` has rows for.

        With ``rebalance``, rows hashed on another key (such as a merge's output) are first
        grouped by output partition so each partition gets few, well-sized files. Rows are
        sorted within each task by partition and sort columns, which the partitioned writer
        needs anyway, and which gives tight min/max statistics on the sort columns.
        """
        out = df.select(*self.columns)
        if rebalance:
            out = self._rebalanced(out)
        if self.sort_cols:
            out = out.sortWithinPartitions(*self.partition_cols, *self.sort_cols)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_cols)
            .parquet(self.path)
        )

    def partition_path(self, values: Sequence[str]) -> str:
        parts = [
            f"{c}={escape_partition_value(str(v))}"
            for c, v in zip(self.partition_cols, values, strict=False)
        ]
        return "/".join([self.path, *parts])

    def clear_partitions(self, partitions: Iterable[Sequence[str]]) -> None:
        """Leave each given partition (a prefix of partition values) with no rows."""
        for values in partitions:
            depth = len(values)
            remaining = [c for c in self.columns if c not in self.partition_cols[:depth]]
            empty = self.spark.createDataFrame([], self.schema).select(*remaining)
            writer = empty.write.mode("overwrite")
            if self.partition_cols[depth:]:
                writer = writer.partitionBy(*self.partition_cols[depth:])
            writer.parquet(self.partition_path(values))

    def write_all(self, df: DataFrame) -> None:
        """Create or fully replace the dataset."""
        out = df.select(*self.columns)
        if self.sort_cols:
            out = out.sortWithinPartitions(*self.partition_cols, *self.sort_cols)
        out.write.mode("overwrite").partitionBy(*self.partition_cols).parquet(self.path)

    def where_partition(self, col: str, values: Sequence[str]) -> DataFrame:
        return self.read().where(F.col(col).isin(*values))
