"""Loading what is sound in a release that breaks constraints, and keeping the rest aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.operators.assemble import StagedRelease, staged_release, wide_rows
from termvault.operators.merge import merge_by_hash
from termvault.operators.sheets import SheetLayout
from termvault.plans.changes import StoreChange, finish_changes
from termvault.plans.release import (
    ExtractionError,
    check_labels_routed,
    merge_and_write,
    raise_if_any,
    extraction_errors,
)
from termvault.session import Scratch, materialize
from termvault.sources.store import ServingStore
from termvault.sources.tables import Landing
from termvault.spec import CORE, KEY, TARGETS, TargetSpec

SOUND = "sound"


def judge_rows(rows: DataFrame, spec: TargetSpec, core_keys: DataFrame | None) -> DataFrame:
    """Add ``fate``: the first constraint that a staged row breaks, or ``sound``.

    All copies of a repeated key break it. ``core_keys`` are those that extension rows may refer to.
    """
    missing = F.lit(False)
    for column in spec.not_null:
        missing = missing | F.col(column).isNull()
    repeated = rows.groupBy(*KEY).count().where("count > 1").select(*KEY, F.lit(True).alias("repeated"))
    judged = rows.join(repeated, list(KEY), "left")
    fate = F.when(missing, F.lit("not_null")).when(F.col("repeated"), F.lit("primary_key"))
    if core_keys is not None:
        judged = judged.join(core_keys.withColumn("known", F.lit(True)), list(KEY), "left")
        fate = fate.when(F.col("known").isNull(), F.lit("foreign_key"))
    return judged.withColumn("fate", fate.otherwise(F.lit(SOUND))).select(*rows.columns, "fate")


def quarantine_release_load(
    spark: SparkSession, landing: Landing, store: ServingStore, versao: str, quarantine: str
) -> DataFrame:
    """Load the sound rows of a release and write the others to the ``quarantine`` folder.

    An extension row is sound only if its core row is stored or sound itself. Rows set aside are
    written whole, as JSON, with their reason, in a partition of the release that replaces that of
    an earlier load; this happens before the store changes. An extraction error raises, and nothing
    is written.

    Returns ``target, tabela, codigo, row_hash, fate`` for each staged row. The fate is ``not_null``,
    ``primary_key`` or ``foreign_key`` for rows set aside, else ``inserted``, ``updated`` or
    ``unchanged``. Stored rows are never deleted.
    """
    layout = SheetLayout(landing, [versao])
    raise_if_any(extraction_errors(layout), ExtractionError, "extraction errors")
    check_labels_routed(layout, [versao])
    finish_changes(spark, store)
    with Scratch(spark, "quarantine") as scratch:
        staged = staged_release(layout, scratch.table(wide_rows(layout)))
        terms = scratch.table(judge_rows(staged.termo, CORE, None))
        stored = store.read(CORE).where(F.col("versao") == versao).select(*KEY)
        core_keys = terms.where(F.col("fate") == SOUND).select(*KEY).unionByName(stored).distinct()
        judged = {
            spec.name: terms
            if spec is CORE
            else scratch.table(judge_rows(staged.get(spec.name), spec, core_keys))
            for spec in TARGETS
        }
        sound = StagedRelease(*(judged[s.name].where(F.col("fate") == SOUND).drop("fate") for s in TARGETS))
        fates, aside = None, None
        for spec in TARGETS:
            merged = merge_by_hash(sound.get(spec.name), store.read(spec), spec, [versao])
            rows = judged[spec.name]
            found = (
                rows.join(merged.select(*KEY, "status"), list(KEY), "left")
                .withColumn("fate", F.when(F.col("fate") == SOUND, F.col("status")).otherwise(F.col("fate")))
                .select(F.lit(spec.name).alias("target"), "tabela", "codigo", "row_hash", "fate")
            )
            kept = rows.where(F.col("fate") != SOUND).select(
                "versao",
                F.lit(spec.name).alias("target"),
                "fate",
                F.to_json(F.struct(*spec.schema.fieldNames()), {"ignoreNullFields": "false"}).alias("content"),
            )
            fates = found if fates is None else fates.unionByName(found)
            aside = kept if aside is None else aside.unionByName(kept)
        fates = materialize(fates)
        aside.drop("versao").write.mode("overwrite").parquet(f"{quarantine}/versao={versao}")
        with StoreChange(spark, store) as change:
            merge_and_write(spark, sound, store, [versao], None, change)
    return fates
