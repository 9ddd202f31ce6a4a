"""Store maintenance: deleting terms together with their extension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.plans.changes import StoreChange, finish_changes
from termvault.session import materialize
from termvault.sources.store import ServingStore
from termvault.spec import CORE, EXTENSIONS, KEY, TARGETS


def cascade_delete(spark: SparkSession, store: ServingStore, deletions: DataFrame) -> DataFrame:
    """Delete the requested core terms and the extension rows of every deleted term.

    A request names a key exactly; absent keys do nothing and repeated requests count once. An
    extension row goes only when its core row goes. Only partitions holding a deleted row are
    rewritten, and a partition left with no rows is cleared. All targets change together: a
    deletion that stops midway is finished by the next job on the store. Returns ``target, versao, tabela,
    codigo`` for each deleted row.
    """
    finish_changes(spark, store)
    requested = deletions.select(*KEY).distinct()
    core_deleted = store.read(CORE).join(requested, list(KEY), "left_semi").select(*KEY)
    parts = [core_deleted.select(F.lit(CORE.name).alias("target"), *KEY)]
    for spec in EXTENSIONS:
        parts.append(
            store.read(spec)
            .join(core_deleted, list(KEY), "left_semi")
            .select(F.lit(spec.name).alias("target"), *KEY)
        )
    deleted = parts[0]
    for p in parts[1:]:
        deleted = deleted.unionByName(p)
    deleted = materialize(deleted)

    touched = deleted.select("target", "versao", "tabela").distinct().collect()
    if touched:
        with StoreChange(spark, store) as change:
            _rewrite(spark, store, deleted, touched, change)
    return deleted


def _rewrite(spark, store, deleted, touched, change) -> None:
    partitions = []
    for spec in TARGETS:
        affected = {(r["versao"], r["tabela"]) for r in touched if r["target"] == spec.name}
        if not affected:
            continue
        parts = F.broadcast(spark.createDataFrame(sorted(affected), "versao string, tabela string"))
        gone = deleted.where(F.col("target") == spec.name).select(*KEY)
        remaining = change.table(
            spec,
            store.read(spec)
            .join(parts, ["versao", "tabela"], "left_semi")
            .join(gone, list(KEY), "left_anti"),
        )
        kept = {tuple(r) for r in remaining.select("versao", "tabela").distinct().collect()}
        partitions += [(spec.name, v, t, (v, t) in kept) for v, t in affected]
    change.apply(partitions)
