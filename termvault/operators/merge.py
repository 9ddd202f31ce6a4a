"""Hash-based merge of staged rows into a stored table.

Rows match on (versao, tabela, codigo), compared exactly. A source key absent from the target
is inserted; a key in both keeps the stored row when the supplied ``row_hash`` values are equal
(even if the incoming text differs in edge white space) and takes the source's values when they
differ; target keys the source lacks are retained untouched. Nothing is deleted and the hash is
never recomputed. The join is one shuffle on the key; target rows of other releases are pruned
by partition before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.spec import KEY, TARGETS, TargetSpec

INSERTED, UPDATED, UNCHANGED, RETAINED = "inserted", "updated", "unchanged", "retained"


def merge_by_hash(
    source: DataFrame,
    target: DataFrame,
    spec: TargetSpec,
    versoes: Sequence[str] | None = None,
) -> DataFrame:
    """The target after merging ``source``, with a ``status`` column.

    With ``versoes`` the target is first limited to those releases (the merge can change no
    other); without it, every target row takes part and unmatched ones come back retained.
    """
    value_cols = [*spec.attributes, "row_hash"]
    if versoes is not None:
        target = target.where(F.col("versao").isin(*versoes))
    s = source.select(
        *KEY, *[F.col(c).alias(f"s_{c}") for c in value_cols], F.lit(True).alias("s_in")
    )
    t = target.select(
        *KEY, *[F.col(c).alias(f"t_{c}") for c in value_cols], F.lit(True).alias("t_in")
    )
    joined = s.join(t, list(KEY), "full_outer")
    status = (
        F.when(F.col("t_in").isNull(), F.lit(INSERTED))
        .when(F.col("s_in").isNull(), F.lit(RETAINED))
        .when(F.col("s_row_hash").eqNullSafe(F.col("t_row_hash")), F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATED))
    )
    take_source = F.col("status").isin(INSERTED, UPDATED)
    return joined.withColumn("status", status).select(
        *KEY,
        *[
            F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
            for c in value_cols
        ],
        "status",
    )


def merge_counts(merged: DataFrame, spec: TargetSpec, by: Sequence[str] = ("tabela",)) -> DataFrame:
    """Inserted, updated and unchanged source rows per group; retained rows are not counted."""
    st = F.col("status")
    return (
        merged.where(st != RETAINED)
        .groupBy(*by)
        .agg(
            F.count_if(st == INSERTED).alias("inserted"),
            F.count_if(st == UPDATED).alias("updated"),
            F.count_if(st == UNCHANGED).alias("unchanged"),
        )
        .select(F.lit(spec.name).alias("target"), *by, "inserted", "updated", "unchanged")
    )


def upsert_counts(staged, store_tables, versoes: Sequence[str]) -> DataFrame:
    """``target, tabela, inserted, updated, unchanged`` for every staged (target, tabela)."""
    parts = [
        merge_counts(
            merge_by_hash(staged.get(spec.name), store_tables.get(spec.name), spec, versoes), spec
        )
        for spec in TARGETS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_report(counts: DataFrame, spark=None) -> DataFrame:
    """Exactly one row per target, counts summed over tables, zeros where nothing was staged."""
    spark = spark or counts.sparkSession
    targets = spark.createDataFrame([(i, spec.name) for i, spec in enumerate(TARGETS)], "ord int, target string")
    sums = counts.groupBy("target").agg(
        *[F.sum(c).alias(c) for c in ("inserted", "updated", "unchanged")]
    )
    return (
        F.broadcast(targets)
        .join(sums, "target", "left")
        .orderBy("ord")
        .select(
            "target",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "unchanged")],
        )
    )
