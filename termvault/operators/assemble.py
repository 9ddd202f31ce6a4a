"""Staged rows of a release: normalized columns, release label, table number and hash.

``staged_release`` builds all three targets from one pass over the grid: the rows are projected
to the union of the targets' columns, copies removed once, and each target is a filter and
projection of that shared frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.functions.dates import lenient_date
from termvault.functions.hashing import content_hash
from termvault.functions.text import strip_ws
from termvault.operators.sheets import SheetLayout, dedupe_grid_rows, position_value
from termvault.spec import CORE, MEDICAMENTO, OPME, TARGETS, TargetSpec


def _prefixed(spec: TargetSpec) -> list:
    cols = [position_value(spec, "codigo").alias(f"{spec.name}__codigo")]
    cols += [position_value(spec, c).alias(f"{spec.name}__{c}") for c in spec.attributes]
    return cols


def assemble(df: DataFrame, spec: TargetSpec, versao_col: str = "versao") -> DataFrame:
    """Target rows in stored column order from a frame of ``<target>__<column>`` text columns."""
    values = {}
    for c in ("codigo", *spec.attributes):
        raw = F.col(f"{spec.name}__{c}")
        values[c] = lenient_date(raw) if c in spec.dates else raw
    tabela = F.col("tabela") if spec.tabela is None else F.lit(spec.tabela)
    return df.where(F.col(f"{spec.name}_ok")).select(
        F.col(versao_col).alias("versao"),
        tabela.alias("tabela"),
        *[values[c].alias(c) for c in ("codigo", *spec.attributes)],
        content_hash([values[c] for c in spec.hashed]).alias("row_hash"),
    )


@dataclass(frozen=True)
class StagedRelease:
    """Staged rows of one or more releases, one DataFrame per target."""

    termo: DataFrame
    medicamento: DataFrame
    opme: DataFrame

    def get(self, name: str) -> DataFrame:
        return {"termo": self.termo, "medicamento": self.medicamento, "opme": self.opme}[name]

    def items(self):
        return [(spec, self.get(spec.name)) for spec in TARGETS]


def wide_rows(layout: SheetLayout) -> DataFrame:
    """Kept rows with every target's text columns, copies removed (one shuffle)."""
    rows = layout.kept_rows()
    return dedupe_grid_rows(
        rows.select(
            "versao",
            "tabela",
            "sheet_id",
            "row_idx",
            *[F.col(f"{spec.name}_ok") for spec in TARGETS],
            *[c for spec in TARGETS for c in _prefixed(spec)],
        )
    )


def staged_release(layout: SheetLayout, wide: DataFrame | None = None) -> StagedRelease:
    """All three targets of the layout's release(s)."""
    wide = wide_rows(layout) if wide is None else wide
    return StagedRelease(*(assemble(wide, spec) for spec in TARGETS))


def assemble_target(layout: SheetLayout, spec: TargetSpec) -> DataFrame:
    rows = layout.kept_rows()
    narrow = dedupe_grid_rows(
        rows.select("versao", "tabela", "sheet_id", "row_idx", f"{spec.name}_ok", *_prefixed(spec))
    )
    return assemble(narrow, spec)


def assemble_core(layout: SheetLayout) -> DataFrame:
    return assemble_target(layout, CORE)


def assemble_medicamento(layout: SheetLayout) -> DataFrame:
    return assemble_target(layout, MEDICAMENTO)


def assemble_opme(layout: SheetLayout) -> DataFrame:
    return assemble_target(layout, OPME)


def untrimmed_codes(core: DataFrame) -> DataFrame:
    """Staged codes with edge white space, and whether their trimmed spelling also occurs.

    Columns ``versao, tabela, codigo, trimmed, clash``.
    """
    untrimmed = core.select("versao", "tabela", "codigo").withColumn(
        "trimmed", strip_ws(F.col("codigo"))
    ).where(F.col("codigo") != F.col("trimmed"))
    wanted = untrimmed.select("versao", "tabela", F.col("trimmed").alias("codigo")).distinct()
    present = (
        core.select("versao", "tabela", "codigo")
        .join(wanted, ["versao", "tabela", "codigo"], "left_semi")
        .distinct()
        .select("versao", "tabela", F.col("codigo").alias("trimmed"), F.lit(True).alias("clash"))
    )
    return untrimmed.join(present, ["versao", "tabela", "trimmed"], "left").select(
        "versao", "tabela", "codigo", "trimmed", F.coalesce(F.col("clash"), F.lit(False)).alias("clash")
    )

