"""Typed rows of each target from labelled sheet rows.

Values are taken from the position of the label mapped to each canonical column; a column
whose label is absent reads as a typed null. Stored text is never trimmed: trimming applies
only to labels, the blank-code test and the hash input, so ``" 01"`` and ``"01"`` remain
different codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.functions.dates import lenient_date
from termvault.functions.hashing import canonical_text, content_hash
from termvault.functions.text import strip_ws
from termvault.operators.sheets import SheetLayout, dedupe_grid_rows, position_value
from termvault.spec import CORE, MEDICAMENTO, OPME, TargetSpec


def _raw_columns(spec: TargetSpec) -> list:
    cols = [position_value(spec, "codigo").alias("codigo")]
    cols += [position_value(spec, c).alias(c) for c in spec.attributes]
    return cols


def raw_rows(layout: SheetLayout, spec: TargetSpec) -> DataFrame:
    """Kept rows of sheets that pass ``spec``'s checks, values still text, copies removed."""
    rows = layout.kept_rows().where(F.col(f"{spec.name}_ok"))
    return dedupe_grid_rows(
        rows.select("versao", "tabela", "sheet_id", "row_idx", *_raw_columns(spec))
    )


def typed(df: DataFrame, spec: TargetSpec) -> DataFrame:
    """Parse the date columns of ``spec`` leniently; other columns stay text."""
    return df.select(
        *[
            lenient_date(F.col(c)).alias(c) if c in spec.dates else F.col(c)
            for c in df.columns
        ]
    )


def normalize(layout: SheetLayout, spec: TargetSpec) -> DataFrame:
    """``sheet_id, row_idx, codigo`` and the typed attributes of ``spec``."""
    return typed(raw_rows(layout, spec), spec).select(
        "sheet_id", "row_idx", "codigo", *spec.attributes
    )


def normalize_core(layout: SheetLayout) -> DataFrame:
    return normalize(layout, CORE)


def normalize_medicamento(layout: SheetLayout) -> DataFrame:
    return normalize(layout, MEDICAMENTO)


def normalize_opme(layout: SheetLayout) -> DataFrame:
    return normalize(layout, OPME)


def fill_optional(layout: SheetLayout) -> DataFrame:
    """``sheet_id, row_idx, descricao``: the description, null where the sheet has none."""
    return raw_rows(layout, CORE).select("sheet_id", "row_idx", "descricao")


def union_parts(layout: SheetLayout) -> DataFrame:
    """Core rows of every routed sheet under their (versao, tabela), parts kept together."""
    return raw_rows(layout, CORE).select(
        "versao", "tabela", "sheet_id", "row_idx", "codigo", "termo"
    )


def canonical_rows(layout: SheetLayout) -> DataFrame:
    """``sheet_id, row_idx, canonical``: the text each core row's hash is taken over."""
    core = normalize_core(layout)
    return core.select("sheet_id", "row_idx", canonical_text(CORE.hashed).alias("canonical"))


def hash_rows(layout: SheetLayout) -> DataFrame:
    """``sheet_id, row_idx, row_hash`` of each core row."""
    core = normalize_core(layout)
    return core.select("sheet_id", "row_idx", content_hash(CORE.hashed).alias("row_hash"))


def date_cells(layout: SheetLayout) -> DataFrame:
    """Every date cell of the core rows: ``versao, tabela, codigo, sheet_id, row_idx, column,
    raw, value``."""
    rows = raw_rows(layout, CORE)
    cells = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in CORE.dates]
    )
    return rows.select(
        "versao", "tabela", "codigo", "sheet_id", "row_idx", F.inline(cells)
    ).withColumn("value", lenient_date(F.col("raw")))


def lenient_date_cells(layout: SheetLayout) -> DataFrame:
    return date_cells(layout).select("sheet_id", "row_idx", "column", "raw", "value")


def unparsed_date_cells(layout: SheetLayout) -> DataFrame:
    """Date cells holding non-blank text that parsed to null."""
    return date_cells(layout).where(
        F.col("raw").isNotNull() & (strip_ws(F.col("raw")) != F.lit("")) & F.col("value").isNull()
    ).select("versao", "tabela", "codigo", "sheet_id", "row_idx", "column", "raw")


def extra_attributes(layout: SheetLayout) -> DataFrame:
    """Unmapped core labels of each row as a ``label -> value`` map, nulls left out."""
    rows = dedupe_grid_rows(
        layout.kept_rows()
        .where(F.col(f"{CORE.name}_ok"))
        .select(
            "versao",
            "tabela",
            "sheet_id",
            "row_idx",
            position_value(CORE, "codigo").alias("codigo"),
            F.transform("extras", lambda e: F.get(F.col("cells"), e["position"])).alias("values"),
            "extras",
        )
    )
    pairs = F.transform(
        "extras",
        lambda e, i: F.struct(e["label"].alias("key"), F.get(F.col("values"), i).alias("value")),
    )
    atributos = F.map_from_entries(F.filter(pairs, lambda p: p["value"].isNotNull()))
    return rows.select(
        "versao", "tabela", "sheet_id", "row_idx", "codigo", atributos.alias("atributos")
    )
