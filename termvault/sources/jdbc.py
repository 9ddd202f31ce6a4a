"""Merging staged rows into an external relational database over JDBC.

Spark computes which rows are new or changed against the database table's keys and hashes
(read in parallel, one connection per release and table), writes only those rows in parallel to a
uniquely named buffer table, and then one ``MERGE`` statement, run in one transaction, applies
them with the hash rule: insert new keys, overwrite non-key columns where the hash differs,
delete nothing. The buffer table is dropped afterwards. The database must be reachable from
the Spark driver and every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.operators.constraints import require_unique_keys
from termvault.operators.merge import INSERTED, UPDATED, load_report, merge_by_hash, merge_counts
from termvault.session import materialize
from termvault.spec import KEY, TargetSpec


def merge_statement(table: str, buffer: str, spec: TargetSpec) -> str:
    """Standard SQL MERGE applying buffered rows to ``table`` by key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in KEY)
    values = [*spec.attributes, "row_hash"]
    sets = ", ".join(f"{c} = s.{c}" for c in values)
    cols = [*KEY, *values]
    return (
        f"MERGE INTO {table} t USING {buffer} s ON ({on}) "
        f"WHEN MATCHED AND t.row_hash <> s.row_hash THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
        f"VALUES ({', '.join('s.' + c for c in cols)})"
    )


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run ``statements`` in one transaction through the JVM's JDBC driver manager."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def partition_predicates(partitions: list[tuple[str, str]]) -> list[str]:
    """A condition for each (versao, tabela), so that each is read over a connection of its own."""

    def quoted(value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    return [f"versao = {quoted(v)} AND tabela = {quoted(t)}" for v, t in sorted(partitions)]


def read_keys(
    spark: SparkSession, source: DataFrame, url: str, table: str, properties: dict
) -> DataFrame:
    """Keys and hashes that the database table holds in the partitions of ``source``."""
    partitions = [tuple(r) for r in source.select("versao", "tabela").distinct().collect()]
    columns = [*KEY, "row_hash"]
    if not partitions:
        return source.select(*columns).limit(0)
    return spark.read.jdbc(
        url,
        f"(SELECT {', '.join(columns)} FROM {table}) AS stored_keys",
        predicates=partition_predicates(partitions),
        properties=properties,
    )


def relational_merge(
    spark: SparkSession,
    source: DataFrame,
    spec: TargetSpec,
    url: str,
    table: str,
    properties: dict | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Merge ``source`` into database ``table``; returns the target's one-row count report."""
    properties = dict(properties or {})
    source = materialize(source)
    require_unique_keys(source)
    current = read_keys(spark, source, url, table, properties)
    for column in spec.attributes:
        current = current.withColumn(column, F.lit(None).cast(spec.schema[column].dataType))
    merged = materialize(merge_by_hash(source, current, spec))
    counts = merge_counts(merged, spec).collect()
    changed = merged.where(F.col("status").isin(INSERTED, UPDATED)).drop("status")
    buffer = f"{table}_buffer_{uuid.uuid4().hex[:12]}"
    try:
        (
            changed.repartition(num_partitions)
            .write.format("jdbc")
            .option("url", url)
            .option("dbtable", buffer)
            .option("batchsize", 10000)
            .options(**properties)
            .mode("errorifexists")
            .save()
        )
        _execute(spark, url, properties, [merge_statement(table, buffer, spec)])
    finally:
        _execute(spark, url, properties, [f"DROP TABLE IF EXISTS {buffer}"])
    rows = spark.createDataFrame(
        [(r["target"], r["tabela"], r["inserted"], r["updated"], r["unchanged"]) for r in counts],
        "target string, tabela string, inserted bigint, updated bigint, unchanged bigint",
    )
    return load_report(rows).where(F.col("target") == spec.name)
