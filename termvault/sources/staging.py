"""The staging area: one partitioned snapshot of every extracted release.

``<root>/core`` is partitioned by ``versao`` and ``tabela``; ``<root>/medicamento`` and
``<root>/opme`` by ``versao``. Staging is the restart point between extraction and loading: a
load reads only the release's partitions, and rewriting a release is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.operators.assemble import StagedRelease
from termvault.sources.datasets import PartitionedDataset
from termvault.spec import CORE, TARGETS, TargetSpec


class Staging:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def dataset(self, spec: TargetSpec) -> PartitionedDataset:
        if spec is CORE:
            return PartitionedDataset(
                self.spark, f"{self.root}/core", CORE.schema, ("versao", "tabela"), ("codigo",)
            )
        return PartitionedDataset(
            self.spark, f"{self.root}/{spec.name}", spec.schema, ("versao",), ("codigo",)
        )

    def write_core(self, rows: DataFrame) -> None:
        """Replace the (versao, tabela) partitions present in ``rows``; others keep their rows."""
        self.dataset(CORE).replace_partitions(rows)

    def write_extension(self, spec: TargetSpec, rows: DataFrame, versoes: Sequence[str]) -> None:
        """Replace the extension's rows of each release in ``versoes``.

        A release with no rows in ``rows`` is left with no rows of this extension.
        """
        ds = self.dataset(spec)
        present = {r["versao"] for r in rows.select("versao").distinct().collect()}
        if present:
            ds.replace_partitions(rows)
        ds.clear_partitions([(v,) for v in versoes if v not in present])

    def read(self, spec: TargetSpec, versoes: Sequence[str]) -> DataFrame:
        return self.dataset(spec).where_partition("versao", list(versoes))

    def release(self, versoes: Sequence[str]) -> StagedRelease:
        return StagedRelease(*(self.read(spec, versoes) for spec in TARGETS))

    def scan(self, versao: str) -> DataFrame:
        """``target, versao, tabela, codigo, row_hash`` of every staged row of ``versao``."""
        parts = [
            self.read(spec, [versao]).select(
                F.lit(spec.name).alias("target"), "versao", "tabela", "codigo", "row_hash"
            )
            for spec in TARGETS
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

