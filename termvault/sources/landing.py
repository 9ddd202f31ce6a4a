"""Discovering and routing the workbooks of each release.

Every function works on the whole landing listing (all releases at once); callers filter a
release with ``where(versao == v)``. The listing and sheet tables hold one row per file and per
sheet, so these plans are small; only the cell grid is large, and it is not read here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termvault.functions.text import strip_label

# File names: workbooks end in ".xlsx"; lock files start with "~$"; submission-format
# workbooks that duplicate other tables contain "TUSS 64"; the multi-table workbook contains
# "Demais terminologias". All tests are case-sensitive and look at the base name only.
WORKBOOK_SUFFIX = ".xlsx"
LOCK_PREFIX = "~$"
SUBMISSION_MARKER = "TUSS 64"
MULTI_TABLE_MARKER = "Demais terminologias"

# Table number in a standalone workbook's file name, and in a multi-table workbook's sheet name.
FILE_TABLE_PATTERN = r"TUSS ([0-9]+)"
SHEET_TABLE_PATTERN = r"Tab ([0-9]+)"

# Sheet names (trimmed, lower-cased) that are covers, indexes or metadata, not data.
COVER_PREFIX = "capa"
INDEX_NAMES = ("índice", "indice")
LIST_MARKER = "lista de terminologias"


def _is_candidate(name):
    return (
        name.endswith(WORKBOOK_SUFFIX)
        & ~name.startswith(LOCK_PREFIX)
        & ~name.contains(SUBMISSION_MARKER)
    )


def release_file_scan(release_files: DataFrame) -> DataFrame:
    """Candidate terminology workbooks: ``versao, file_id, rel_path, file_name``."""
    return release_files.where(_is_candidate(F.col("file_name"))).select(
        "versao", "file_id", "rel_path", "file_name"
    )


def data_sheet_catalog(release_files: DataFrame, workbook_sheets: DataFrame) -> DataFrame:
    """Data sheets of candidate workbooks, dropping covers, indexes and lists by name.

    Columns ``versao, file_id, sheet_id, sheet_pos, sheet_name`` (name untrimmed).
    """
    files = release_file_scan(release_files).select("file_id", "versao")
    n = F.lower(strip_label(F.col("sheet_name")))
    dropped = n.startswith(COVER_PREFIX) | n.isin(*INDEX_NAMES) | n.contains(LIST_MARKER)
    return (
        workbook_sheets.join(files, "file_id")
        .where(~dropped)
        .select("versao", "file_id", "sheet_id", "sheet_pos", "sheet_name")
    )


def _extract(col, pattern):
    return F.nullif(F.regexp_extract(col, pattern, 1), F.lit(""))


def source_routing(release_files: DataFrame, workbook_sheets: DataFrame) -> DataFrame:
    """Assign every data sheet to its terminology table, reporting routing errors.

    Columns ``versao, file_id, sheet_id, tabela, error``. ``error`` is one of ``sheet_name``
    (multi-table sheet without a table number), ``sheet_count`` (standalone workbook without
    exactly one data sheet), ``file_name`` (standalone workbook without a table number) and
    ``no_sources`` (a release label with no routed sheet at all); it is null on routed rows.
    The table number stays text: ``019`` is not ``19``.
    """
    files = release_file_scan(release_files)
    catalog = data_sheet_catalog(release_files, workbook_sheets)
    multi = F.col("file_name").contains(MULTI_TABLE_MARKER)

    multi_rows = (
        catalog.join(files.where(multi).select("file_id"), "file_id", "left_semi")
        .withColumn("tabela", _extract(F.col("sheet_name"), SHEET_TABLE_PATTERN))
        .select(
            "versao",
            "file_id",
            "sheet_id",
            "tabela",
            F.when(F.col("tabela").isNull(), F.lit("sheet_name")).alias("error"),
        )
    )

    per_file = catalog.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_sheets"), F.min("sheet_id").alias("only_sheet")
    )
    digits = _extract(F.col("file_name"), FILE_TABLE_PATTERN)
    error = F.when(F.coalesce(F.col("data_sheets"), F.lit(0)) != 1, F.lit("sheet_count")).when(
        digits.isNull(), F.lit("file_name")
    )
    single_rows = (
        files.where(~multi)
        .join(per_file, "file_id", "left")
        .withColumn("error", error)
        .select(
            "versao",
            "file_id",
            F.when(F.col("error").isNull(), F.col("only_sheet")).alias("sheet_id"),
            F.when(F.col("error").isNull(), digits).alias("tabela"),
            "error",
        )
    )

    rows = multi_rows.unionByName(single_rows)
    routed_labels = rows.where(F.col("error").isNull()).select("versao").distinct()
    no_sources = (
        release_files.select("versao")
        .distinct()
        .join(routed_labels, "versao", "left_anti")
        .select(
            "versao",
            F.lit(None).cast("long").alias("file_id"),
            F.lit(None).cast("long").alias("sheet_id"),
            F.lit(None).cast("string").alias("tabela"),
            F.lit("no_sources").alias("error"),
        )
    )
    return rows.unionByName(no_sources)


def routed_sheets(routing: DataFrame) -> DataFrame:
    """Routed rows only: ``versao, file_id, sheet_id, tabela``."""
    return routing.where(F.col("error").isNull()).select("versao", "file_id", "sheet_id", "tabela")


def table_number_order(col) -> list:
    """Sort keys that order digit strings as integers of any length (``019`` as 19)."""
    stripped = F.regexp_replace(col, r"^0+(?=[0-9])", "")
    return [F.length(stripped), stripped]


def source_order(release_files: DataFrame, workbook_sheets: DataFrame) -> DataFrame:
    """Processing position of each routed sheet within its release.

    Sorted by table number read as an integer, then sheet name, then path, by code point.
    Columns ``versao, sheet_id, tabela, sheet_name, rel_path, ord`` (1-based).
    """
    routed = routed_sheets(source_routing(release_files, workbook_sheets))
    named = routed.join(workbook_sheets.select("sheet_id", "sheet_name"), "sheet_id").join(
        release_files.select("file_id", "rel_path"), "file_id"
    )
    w = Window.partitionBy("versao").orderBy(
        *table_number_order(F.col("tabela")), "sheet_name", "rel_path", "sheet_id"
    )
    return named.select(
        "versao",
        "sheet_id",
        "tabela",
        "sheet_name",
        "rel_path",
        F.row_number().over(w).cast("int").alias("ord"),
    )


def extension_fanout(release_files: DataFrame, workbook_sheets: DataFrame) -> DataFrame:
    """Which staged targets each routed table feeds: ``versao, tabela, target, sheets``.

    Every table feeds ``core``; table ``20`` also feeds ``medicamento`` and ``19`` feeds
    ``opme`` (exact text, so ``019`` feeds only the core).
    """
    routed = routed_sheets(source_routing(release_files, workbook_sheets))
    per_table = routed.groupBy("versao", "tabela").agg(F.count(F.lit(1)).alias("sheets"))
    targets = F.array(
        F.lit("core"),
        F.when(F.col("tabela") == "20", F.lit("medicamento")),
        F.when(F.col("tabela") == "19", F.lit("opme")),
    )
    return per_table.select(
        "versao",
        "tabela",
        F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("target"),
        "sheets",
    )


def release_inventory(release_files: DataFrame, workbook_sheets: DataFrame) -> DataFrame:
    """One row per landed file: how it was used.

    ``status`` is the first of ``lock``, ``submission``, ``not_workbook``, ``rejected`` (a
    routing error names the file) and ``routed``. ``data_sheets`` counts its data sheets for
    rejected and routed files; ``tables`` lists its routed table numbers, sorted as text.
    """
    routing = source_routing(release_files, workbook_sheets)
    rejected = (
        routing.where(F.col("error").isNotNull() & F.col("file_id").isNotNull())
        .select("file_id")
        .distinct()
        .withColumn("rejected", F.lit(True))
    )
    tables = (
        routed_sheets(routing)
        .groupBy("file_id")
        .agg(F.array_sort(F.collect_set("tabela")).alias("tables"))
    )
    sheets = (
        data_sheet_catalog(release_files, workbook_sheets)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("data_sheets"))
    )
    name = F.col("file_name")
    status = (
        F.when(name.startswith(LOCK_PREFIX), F.lit("lock"))
        .when(name.contains(SUBMISSION_MARKER), F.lit("submission"))
        .when(~name.endswith(WORKBOOK_SUFFIX), F.lit("not_workbook"))
        .when(F.col("rejected").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("routed"))
    )
    return (
        release_files.join(rejected, "file_id", "left")
        .join(tables, "file_id", "left")
        .join(sheets, "file_id", "left")
        .withColumn("status", status)
        .select(
            "versao",
            "file_id",
            "rel_path",
            "status",
            F.when(
                F.col("status").isin("rejected", "routed"),
                F.coalesce(F.col("data_sheets"), F.lit(0)),
            )
            .cast("long")
            .alias("data_sheets"),
            F.coalesce(F.col("tables"), F.array().cast("array<string>")).alias("tables"),
        )
    )
