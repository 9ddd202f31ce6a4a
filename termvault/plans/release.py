"""Extract, validate and load releases.

``extract_release`` turns the landed sheets of a release into staged rows; ``load_releases``
merges staged releases into the serving store; ``run_release`` and ``backfill_releases``
chain the two. Every check runs before the first write: routing, header and label errors stop
an extraction, and constraint violations stop a load, so a failed job changes nothing.

Writes replace whole partitions of the release being written (dynamic partition overwrite),
which makes every step idempotent: rerunning a stopped job leaves the same result as one
uninterrupted run, without cleanup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.operators.assemble import StagedRelease, staged_release, wide_rows
from termvault.operators.constraints import (
    ValidationError,
    require_unique_keys,
    store_integrity_audit,
    validate_staged,
)
from termvault.operators.merge import INSERTED, RETAINED, UPDATED, merge_by_hash, merge_counts
from termvault.operators.sheets import SheetLayout
from termvault.plans.changes import StoreChange, finish_changes
from termvault.session import Scratch, materialize
from termvault.sources.staging import Staging
from termvault.sources.store import ServingStore
from termvault.sources.tables import Landing
from termvault.spec import CORE, EXTENSIONS, TARGETS

# How many offending rows an error message quotes.
ERRORS_QUOTED = 20


class ExtractionError(ValueError):
    """A release has routing, header or label errors, or no routed sheet."""


def extraction_errors(layout: SheetLayout) -> DataFrame:
    """``versao, file_id, sheet_id, target, error`` for every extraction error."""
    routing = layout.routing.where(F.col("error").isNotNull()).select(
        "versao", "file_id", "sheet_id", F.lit(None).cast("string").alias("target"), "error"
    )
    routed = layout.routed.select("versao", "file_id", "sheet_id")
    headers = layout.layout.where(F.col("header_row_idx").isNull()).select(
        "versao",
        "file_id",
        "sheet_id",
        F.lit(None).cast("string").alias("target"),
        F.lit("no_header").alias("error"),
    )
    labels = (
        layout.requirements.where(F.col("error").isNotNull())
        .join(routed, "sheet_id")
        .select("versao", "file_id", "sheet_id", "target", "error")
    )
    return routing.unionByName(headers).unionByName(labels)


def raise_if_any(df: DataFrame, error: type[ValueError], what: str) -> None:
    sample = df.limit(ERRORS_QUOTED).collect()
    if sample:
        rows = "; ".join(str(r.asDict()) for r in sample)
        raise error(f"{what}: {rows}")


def check_labels_routed(layout: SheetLayout, versoes: Sequence[str]) -> None:
    routed = {r["versao"] for r in layout.routed.select("versao").distinct().collect()}
    missing = [v for v in versoes if v not in routed]
    if missing:
        raise ExtractionError(f"no routed sheet for release(s) {missing}")


def readable_layout(landing: Landing, versoes: Sequence[str]) -> SheetLayout:
    """The sheets of releases that can all be extracted; raises if one can't."""
    layout = SheetLayout(landing, versoes)
    raise_if_any(extraction_errors(layout), ExtractionError, "extraction errors")
    check_labels_routed(layout, versoes)
    return layout


def loadable_rows(landing: Landing, stored_terms: DataFrame, versao: str) -> StagedRelease:
    """What ``run_release`` would load of a release, without writing to staging or the store.

    Raises the same errors for a release that it would refuse.
    """
    layout = readable_layout(landing, [versao])
    staged = staged_release(layout, materialize(wide_rows(layout)))
    raise_if_any(validate_staged(staged, stored_terms, [versao]), ValidationError, "constraint violations")
    return staged


def _staged_counts(staged: StagedRelease) -> list:
    parts = [
        staged.get(spec.name)
        .groupBy("versao", "tabela")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.sheet_target).alias("target"), "versao", "tabela", "rows")
        for spec in TARGETS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.collect()


def stage_releases(
    spark: SparkSession,
    landing: Landing,
    staging: Staging,
    versoes: Sequence[str],
    stored_terms: DataFrame | None = None,
) -> DataFrame:
    """Extract ``versoes`` into staging; with ``stored_terms``, validate before writing.

    The check covers all that a load would then find in staging: the new rows and the rows of
    tables staged earlier that the release no longer routes.
    Returns ``target, versao, tabela, rows`` per written target and table. Tables routed in a
    release replace their staged partitions (empty ones included); staged tables the release no
    longer routes keep their rows.
    """
    versoes = list(dict.fromkeys(versoes))
    layout = readable_layout(landing, versoes)
    with Scratch(spark, "extract") as scratch:
        wide = scratch.table(wide_rows(layout))
        report = _validate_and_stage(spark, layout, wide, staging, versoes, stored_terms)
    return spark.createDataFrame(
        report, "target string, versao string, tabela string, rows bigint"
    )


def _validate_and_stage(spark, layout, wide, staging, versoes, stored_terms) -> list:
    staged = staged_release(layout, wide)
    routed = {
        (r["versao"], r["tabela"])
        for r in layout.routed.select("versao", "tabela").distinct().collect()
    }
    if stored_terms is not None:
        complete = _with_staged_earlier(spark, staged, staging, versoes, routed)
        raise_if_any(
            validate_staged(complete, stored_terms, versoes), ValidationError, "constraint violations"
        )
    counted = {(r["target"], r["versao"], r["tabela"]): r["rows"] for r in _staged_counts(staged)}

    report = []
    staging.write_core(staged.termo)
    empty_tables = [(v, t) for v, t in sorted(routed) if (CORE.sheet_target, v, t) not in counted]
    staging.dataset(CORE).clear_partitions(empty_tables)
    for v, t in sorted(routed):
        report.append((CORE.sheet_target, v, t, counted.get((CORE.sheet_target, v, t), 0)))

    for spec in EXTENSIONS:
        fed = sorted(v for v, t in routed if t == spec.tabela)
        if not fed:
            continue
        staging.write_extension(spec, staged.get(spec.name), fed)
        for v in fed:
            report.append(
                (spec.sheet_target, v, spec.tabela, counted.get((spec.sheet_target, v, spec.tabela), 0))
            )
    return report


def _with_staged_earlier(spark, staged, staging, versoes, routed) -> StagedRelease:
    """New rows and the staged rows of tables that no routed sheet replaces."""
    replaced = F.broadcast(spark.createDataFrame(sorted(routed), "versao string, tabela string"))
    return StagedRelease(
        *(
            staged.get(spec.name).unionByName(
                staging.read(spec, versoes).join(replaced, ["versao", "tabela"], "left_anti")
            )
            for spec in TARGETS
        )
    )


def extract_release(
    spark: SparkSession,
    landing: Landing,
    staging: Staging,
    versao: str,
    stored_terms: DataFrame | None = None,
) -> DataFrame:
    """Extract one release into staging: ``target, versao, tabela, rows`` per written table."""
    return stage_releases(spark, landing, staging, [versao], stored_terms)


def load_releases(
    spark: SparkSession,
    staging: Staging,
    store: ServingStore,
    versoes: Sequence[str],
    before_write=None,
    validated: bool = False,
) -> DataFrame:
    """Merge the staged rows of ``versoes`` into the store, core first.

    Validates all three targets before writing anything. Each target's merge result is written
    beside the store, counted, and then only its partitions with an inserted or updated row are
    rewritten, so an identical reload changes nothing. A load that stops while it rewrites is
    finished by the next job on the store. Returns ``versao, target, inserted,
    updated, unchanged`` with a row for every release and target, zeros included.
    ``before_write``, if given, receives that report after counting and before any write.
    ``validated`` skips the constraint checks when the caller has just checked these rows.
    """
    versoes = list(dict.fromkeys(versoes))
    finish_changes(spark, store)
    staged = staging.release(versoes)
    if not validated:
        raise_if_any(
            validate_staged(staged, store.read(CORE), versoes), ValidationError, "constraint violations"
        )
    with StoreChange(spark, store) as change:
        return merge_and_write(spark, staged, store, versoes, before_write, change)


def merge_and_write(spark, staged, store, versoes, before_write, change) -> DataFrame:
    counts = []
    for spec in TARGETS:
        merged = merge_by_hash(staged.get(spec.name), store.read(spec), spec, versoes)
        counts += merge_counts(change.table(spec, merged), spec, by=("versao", "tabela")).collect()

    totals = {}
    for r in counts:
        acc = totals.setdefault((r["versao"], r["target"]), [0, 0, 0])
        acc[0] += r["inserted"]
        acc[1] += r["updated"]
        acc[2] += r["unchanged"]
    report = [
        (v, spec.name, *totals.get((v, spec.name), [0, 0, 0])) for v in versoes for spec in TARGETS
    ]
    if before_write is not None:
        before_write(report)

    changed = {
        (r["target"], r["versao"], r["tabela"], True) for r in counts if r["inserted"] or r["updated"]
    }
    if changed:
        change.apply(changed)

    return spark.createDataFrame(
        report,
        "versao string, target string, inserted bigint, updated bigint, unchanged bigint",
    )


def load_release(spark: SparkSession, staging: Staging, store: ServingStore, versao: str) -> DataFrame:
    """Load one staged release: ``target, inserted, updated, unchanged`` (three rows)."""
    return load_releases(spark, staging, store, [versao]).select(
        "target", "inserted", "updated", "unchanged"
    )


def run_release(
    spark: SparkSession,
    landing: Landing,
    staging: Staging,
    store: ServingStore,
    versao: str,
    before_write=None,
) -> DataFrame:
    """Extract, validate and load one release; raises before any write on any error."""
    stage_releases(spark, landing, staging, [versao], stored_terms=store.read(CORE))
    return load_releases(spark, staging, store, [versao], before_write, validated=True).select(
        "target", "inserted", "updated", "unchanged"
    )


def backfill_releases(
    spark: SparkSession,
    landing: Landing,
    staging: Staging,
    store: ServingStore,
    versoes: Sequence[str] | None = None,
) -> DataFrame:
    """Load many releases in one job; the result does not depend on their order.

    By default these are all landed releases that can be loaded; one that is named but can't be
    raises, and nothing is written. Every label is extracted and validated first; staging is written for all of them, and the
    store once per target for all of them. Counts are taken against the store as it was before
    the job. Returns ``versao, target, inserted, updated, unchanged``.
    """
    if versoes is None:
        versoes = loadable_releases(spark, landing, store.read(CORE))
    versoes = sorted(set(versoes))
    if not versoes:
        return load_releases(spark, staging, store, [], validated=True)
    stage_releases(spark, landing, staging, versoes, stored_terms=store.read(CORE))
    return load_releases(spark, staging, store, versoes, validated=True)


def loadable_releases(spark: SparkSession, landing: Landing, stored_terms: DataFrame) -> list[str]:
    """Labels of all landed releases without an extraction error or a constraint violation.

    All are extracted and checked together, and nothing is written to staging.
    """
    layout = SheetLayout(landing)
    failed = {r["versao"] for r in extraction_errors(layout).select("versao").distinct().collect()}
    routed = {r["versao"] for r in layout.routed.select("versao").distinct().collect()}
    readable = sorted(routed - failed)
    if not readable:
        return []
    layout = SheetLayout(landing, readable)
    with Scratch(spark, "loadable") as scratch:
        staged = staged_release(layout, scratch.table(wide_rows(layout)))
        broken = store_integrity_audit(staged, stored_terms).select("versao").distinct().collect()
    return sorted(set(readable) - {r["versao"] for r in broken})


def stored_release_rows(store: ServingStore, versao: str) -> DataFrame:
    """``target, tabela, codigo, row_hash`` of every stored row of ``versao``."""
    parts = [
        store.read(spec)
        .where(F.col("versao") == F.lit(versao))
        .select(F.lit(spec.name).alias("target"), "tabela", "codigo", "row_hash")
        for spec in TARGETS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_into_store(
    spark: SparkSession,
    store: ServingStore,
    spec,
    source: DataFrame,
    versoes: Sequence[str],
) -> DataFrame:
    """Merge ``source`` rows of ``versoes`` into one stored target by hash.

    Keys of ``source`` must be unique; a repeated one raises ``ValidationError`` before any write.
    Returns the whole target after the merge with a ``status`` column (``inserted``,
    ``updated``, ``unchanged``, or ``retained`` for rows the source does not name, all other
    releases included), and rewrites only the partitions with an inserted or updated row. Only
    the merged releases are written to scratch; other releases are read where they are, since
    their partitions are never rewritten.
    """
    finish_changes(spark, store)
    source = materialize(source)
    require_unique_keys(source)
    current = store.read(spec)
    merged = materialize(merge_by_hash(source, current, spec, versoes))
    changed = (
        merged.where(F.col("status").isin(INSERTED, UPDATED))
        .select("versao", "tabela")
        .distinct()
    )
    partitions = [(spec.name, r["versao"], r["tabela"], True) for r in changed.collect()]
    if partitions:
        with StoreChange(spark, store) as change:
            change.table(spec, merged.join(F.broadcast(changed), ["versao", "tabela"], "left_semi"))
            change.apply(partitions)
    others = current.where(~F.col("versao").isin(*versoes)).withColumn("status", F.lit(RETAINED))
    return merged.unionByName(others)
