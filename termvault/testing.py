"""Helpers to compare a job's rows with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

# Tables registered as DuckDB views for reference SQL.
TABLES = (
    "release_files",
    "workbook_sheets",
    "sheet_rows",
    "stored_terms",
    "stored_opme",
    "stored_medicamento",
    "code_lookups",
    "term_deletions",
)


def normalize_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, normalize_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(normalize_value(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    """Compare a DataFrame with reference SQL as bags of rows, columns by position."""
    spark_rows = df.collect()
    cols, ref_rows = duckdb_rows(folder, sql)
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = bag(spark_rows), bag(ref_rows)
    if a == b:
        return True, f"{len(spark_rows)} rows match"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (
        f"{sum(a.values())} vs {sum(b.values())} rows; only in job: {only_a}; "
        f"only in reference: {only_b}"
    )
