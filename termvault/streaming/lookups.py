"""Counting what lookup requests ask for while they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.operators.terms import lookup_validity_audit

COUNTS_SCHEMA = "tabela string, request_day date, requests bigint, unknown bigint, not_valid bigint"


def count_outcomes(lookups: DataFrame, terms: DataFrame) -> DataFrame:
    """Requests per table and day, those for unknown codes and those for codes not valid then."""
    outcomes = lookup_validity_audit(lookups, terms).select("lookup_id", "found_versao", "valid")
    return (
        lookups.select("lookup_id", "tabela", F.to_date("requested_at").alias("request_day"))
        .join(outcomes, "lookup_id")
        .groupBy("tabela", "request_day")
        .agg(
            F.count("lookup_id").alias("requests"),
            F.count_if(F.col("found_versao").isNull()).alias("unknown"),
            F.count_if(~F.col("valid")).alias("not_valid"),
        )
    )


def lookup_outcome_monitor(
    spark: SparkSession, lookups: DataFrame, terms: DataFrame, folder: str
) -> DataFrame:
    """Count the outcomes of all lookups that have arrived since the last call, and return all counts.

    ``lookups`` is a stream. Each batch's counts are written under its own number below ``folder``, so
    a batch that is repeated after a stop replaces itself, and a request counts on its own day
    however late it comes. Progress is kept in ``folder``, too.
    """

    def write(batch: DataFrame, number: int) -> None:
        count_outcomes(batch, terms).write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")

    query = (
        lookups.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return (
        spark.read.schema(COUNTS_SCHEMA)
        .parquet(f"{folder}/counts/*")
        .groupBy("tabela", "request_day")
        .agg(*(F.sum(c).alias(c) for c in ("requests", "unknown", "not_valid")))
    )
