"""Declared constraints of the store, checked as jobs.

Parquet tables enforce no keys, so each constraint is a query returning its violations: null
required columns, keys held by more than one row, and extension rows without a core row. A
load runs them over the staged rows of its releases and raises before writing anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.spec import CORE, EXTENSIONS, KEY, TARGETS


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class ValidationError(ValueError):
    """Rows violate a not-null, primary-key or reference constraint."""


def require_unique_keys(rows: DataFrame) -> None:
    """Raise if a key (versao, tabela, codigo) occurs twice: a merge could not apply both rows."""
    repeated = rows.groupBy(*KEY).count().where("count > 1").limit(20).collect()
    if repeated:
        keys = "; ".join(f"{r['versao']}/{r['tabela']}/{r['codigo']}" for r in repeated)
        raise ValidationError(f"repeated keys: {keys}")


def check_not_null(staged) -> DataFrame:
    """``target, tabela, codigo, column``: one row per staged row and null required column."""
    parts = []
    for spec in TARGETS:
        df = staged.get(spec.name)
        nulls = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.not_null]),
            lambda x: x.isNotNull(),
        )
        lacking = reduce(or_, [F.col(c).isNull() for c in spec.not_null])
        parts.append(
            df.where(lacking).select(
                F.lit(spec.name).alias("target"),
                "tabela",
                "codigo",
                F.explode(nulls).alias("column"),
            )
        )
    return _union(parts)


def check_primary_key(staged) -> DataFrame:
    """``target, tabela, codigo, copies`` for keys staged more than once (exact comparison)."""
    parts = []
    for spec in TARGETS:
        counted = (
            staged.get(spec.name)
            .groupBy("versao", "tabela", "codigo")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
        )
        parts.append(
            counted.select(F.lit(spec.name).alias("target"), "tabela", "codigo", "copies")
        )
    return _union(parts)


def check_foreign_key(staged, stored_terms: DataFrame, versoes: Sequence[str]) -> DataFrame:
    """``target, tabela, codigo`` of staged extension rows with no staged or stored core row."""
    core_keys = (
        staged.get(CORE.name)
        .select(*KEY)
        .unionByName(stored_terms.where(F.col("versao").isin(*versoes)).select(*KEY))
        .distinct()
    )
    parts = [
        staged.get(spec.name)
        .join(core_keys, list(KEY), "left_anti")
        .select(F.lit(spec.name).alias("target"), "tabela", "codigo")
        for spec in EXTENSIONS
    ]
    return _union(parts)


def check_keys(staged, stored_terms: DataFrame, versoes: Sequence[str]) -> DataFrame:
    """The rows of ``check_primary_key`` and ``check_foreign_key``, with their ``violation``.

    The keys of all targets and of the stored core are grouped together, in one shuffle.
    """
    stored = stored_terms.where(F.col("versao").isin(*versoes))
    origins = [(spec.name, staged.get(spec.name)) for spec in TARGETS] + [("stored", stored)]
    keys = _union([rows.select(*KEY, F.lit(name).alias("origin")) for name, rows in origins])
    held = keys.groupBy(*KEY).agg(
        *[F.count_if(F.col("origin") == name).alias(name) for name, _ in origins]
    )
    # As in a join, a key with a null refers to no row.
    whole = reduce(and_, [F.col(c).isNotNull() for c in KEY])
    has_core = whole & (F.col(CORE.name) + F.col("stored") > 0)
    broken = [(s.name, "primary_key", F.col(s.name) > 1, F.lit(1).cast("long")) for s in TARGETS]
    broken += [
        (s.name, "foreign_key", (F.col(s.name) > 0) & ~has_core, F.col(s.name)) for s in EXTENSIONS
    ]
    found = F.array(
        *[
            F.when(
                is_broken,
                F.struct(F.lit(name).alias("target"), F.lit(violation).alias("violation"), rows.alias("rows")),
            )
            for name, violation, is_broken, rows in broken
        ]
    )
    return (
        held.where(reduce(or_, [is_broken for _, _, is_broken, _ in broken]))
        .select("tabela", "codigo", F.inline(F.filter(found, lambda x: x.isNotNull())))
        .select("target", "tabela", "codigo", "violation", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
        .drop("col")
    )


def validate_staged(staged, stored_terms: DataFrame, versoes: Sequence[str]) -> DataFrame:
    """Every violation: ``target, tabela, codigo, violation, column``."""
    nn = check_not_null(staged).select(
        "target", "tabela", "codigo", F.lit("not_null").alias("violation"), "column"
    )
    keys = check_keys(staged, stored_terms, versoes).withColumn("column", F.lit(None).cast("string"))
    return nn.unionByName(keys)


def store_integrity_audit(tables, other_terms: DataFrame | None = None) -> DataFrame:
    """Constraint violations of a whole store: ``target, versao, tabela, codigo, violation``.

    Extension rows may also refer to ``other_terms``.
    """
    parts = []
    for spec in TARGETS:
        df = tables.get(spec.name)
        nulls = F.exists(
            F.array(*[F.col(c).isNull() for c in spec.not_null]), lambda x: x
        )
        parts.append(
            df.where(nulls).select(
                F.lit(spec.name).alias("target"), *KEY, F.lit("not_null").alias("violation")
            )
        )
        parts.append(
            df.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(spec.name).alias("target"), *KEY, F.lit("primary_key").alias("violation"))
        )
    core_keys = tables.termo.select(*KEY)
    if other_terms is not None:
        core_keys = core_keys.unionByName(other_terms.select(*KEY))
    core_keys = core_keys.distinct()
    for spec in EXTENSIONS:
        parts.append(
            tables.get(spec.name)
            .join(core_keys, list(KEY), "left_anti")
            .select(F.lit(spec.name).alias("target"), *KEY, F.lit("foreign_key").alias("violation"))
        )
    return _union(parts)
