"""From the decoded cell grid to labelled sheet rows.

The grid holds every sheet of every release in one DataFrame (``sheet_id, row_idx, cells``),
so one plan serves all sheets: the Spark driver never loops over sheets or collects rows.
Per-sheet facts (route, header row, labels, where each canonical column sits) form a small
*layout* table with one row per routed sheet; it is written once to the shared scratch folder
(no cached plans pile up in a long session, and the table survives executor loss) and
broadcast to the grid after a size check. Grid rows delivered twice are removed by a shuffle keyed on
(sheet, row chunk), which spreads a hot sheet over many tasks and keeps each task's rows in
few output partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termvault.functions.text import strip_label, strip_ws
from termvault.session import BROADCAST_MAX_ROWS, bounded_broadcast, materialize
from termvault.sources.landing import routed_sheets, source_routing
from termvault.sources.tables import Landing
from termvault.spec import CORE, TARGETS, TargetSpec

# The header is the first of a sheet's first eight rows whose first cell starts with this
# prefix (case-sensitive, untrimmed).
HEADER_MARKER = "Código"
HEADER_SEARCH_ROWS = 8

# Grid rows per dedup chunk: duplicates share (sheet, chunk), so the dedup shuffle is keyed on
# it instead of on the sheet alone.
DEDUP_CHUNK_ROWS = 1 << 16


def label_map_literal(spec: TargetSpec) -> Column:
    """``label -> canonical column`` of ``spec`` as a map literal."""
    return F.create_map(*[F.lit(x) for pair in spec.labels for x in pair])


def header_labels(cells: Column) -> Column:
    """Trimmed header cells up to, not including, the first null cell."""
    first_null = F.array_position(F.transform(cells, lambda c: c.isNull()), F.lit(True))
    n = F.when(first_null == 0, F.size(cells)).otherwise(first_null - 1)
    return F.transform(F.slice(cells, F.lit(1), n), lambda c: strip_label(c))


def dedupe_grid_rows(df: DataFrame, chunk_rows: int = DEDUP_CHUNK_ROWS) -> DataFrame:
    """Keep one copy of each grid row delivered more than once.

    Copies share (sheet_id, row_idx) and are identical, so a ``distinct`` over the projected
    columns removes them with hash aggregation. The one shuffle is keyed on (sheet_id,
    row_idx div chunk_rows): a hot sheet spreads over many tasks while each task keeps whole
    chunks of few sheets, so partitioned writes downstream open few files per task. Columns
    must be of types that can be grouped (no maps).
    """
    chunk = F.expr(f"row_idx div {int(chunk_rows)}")
    return (
        df.withColumn("_chunk", chunk)
        .repartition("sheet_id", "_chunk")
        .distinct()
        .drop("_chunk")
    )


def _mapped_names(labels: Column, spec: TargetSpec) -> Column:
    """Each label's canonical column, or the label itself when it is not mapped."""
    mapping = label_map_literal(spec)
    return F.transform(labels, lambda lab: F.coalesce(F.try_element_at(mapping, lab), lab))


def _missing(names: Column, required) -> Column:
    """Required names absent from ``names``, in the order required."""
    return F.filter(F.array(*map(F.lit, required)), lambda r: ~F.array_contains(names, r))


def _collisions(names: Column) -> Column:
    """Names given by two or more labels, sorted."""
    return F.array_sort(
        F.array_distinct(F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1))
    )


def _positions(spec: TargetSpec) -> list[str]:
    return list(dict.fromkeys(col for _, col in spec.labels))


@dataclass
class SheetLayout:
    """Routing, header and label layout of the landed sheets, optionally of one release."""

    landing: Landing
    versao: str | Sequence[str] | None = None

    @cached_property
    def release_files(self) -> DataFrame:
        files = self.landing.release_files
        if isinstance(self.versao, str):
            files = files.where(F.col("versao") == F.lit(self.versao))
        elif self.versao is not None:
            files = files.where(F.col("versao").isin(*self.versao))
        return files

    @cached_property
    def routing(self) -> DataFrame:
        return source_routing(self.release_files, self.landing.workbook_sheets)

    @cached_property
    def routed(self) -> DataFrame:
        """Routed sheets, written once to the shared scratch folder: one row per sheet."""
        return materialize(routed_sheets(self.routing))

    @cached_property
    def _routed_is_small(self) -> bool:
        return self.routed.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS

    def _small(self, df: DataFrame) -> DataFrame:
        """Broadcast a per-sheet table when the routed sheet count proves it small."""
        return F.broadcast(df) if self._routed_is_small else df

    @cached_property
    def grid(self) -> DataFrame:
        """Grid rows of routed sheets (copies not yet removed).

        For chosen releases, the range of their sheet ids also goes to the scan, where Parquet
        uses it to skip row groups of other sheets.
        """
        rows = self.landing.sheet_rows
        if self.versao is not None:
            low, high = self.routed.agg(F.min("sheet_id"), F.max("sheet_id")).first()
            rows = rows.where(F.col("sheet_id").between(low, high))
        return rows.join(self._small(self.routed.select("sheet_id")), "sheet_id", "left_semi")

    @cached_property
    def headers(self) -> DataFrame:
        """``sheet_id, header_row_idx, error, header_cells`` per routed sheet.

        Finds the lowest row whose first cell carries the marker, then checks that fewer than
        eight distinct rows lie above it; only those few rows are counted, never a whole sheet.
        """
        first = F.get(F.col("cells"), 0)
        marker = (
            self.grid.where(first.startswith(HEADER_MARKER))
            .groupBy("sheet_id")
            .agg(
                F.min("row_idx").alias("marker_row"),
                F.min_by("cells", "row_idx").alias("header_cells"),
            )
        )
        above = (
            self.grid.select("sheet_id", "row_idx")
            .join(self._small(marker.select("sheet_id", "marker_row")), "sheet_id")
            .where(F.col("row_idx") < F.col("marker_row"))
            .select("sheet_id", "row_idx")
            .distinct()
            .groupBy("sheet_id")
            .agg(F.count(F.lit(1)).alias("rows_above"))
        )
        found = F.col("marker_row").isNotNull() & (
            F.coalesce(F.col("rows_above"), F.lit(0)) < F.lit(HEADER_SEARCH_ROWS)
        )
        return (
            self.routed.select("sheet_id")
            .join(self._small(marker), "sheet_id", "left")
            .join(self._small(above), "sheet_id", "left")
            .select(
                "sheet_id",
                F.when(found, F.col("marker_row")).alias("header_row_idx"),
                F.when(~found, F.lit("no_header")).alias("error"),
                F.when(found, F.col("header_cells")).alias("header_cells"),
            )
        )

    @cached_property
    def layout(self) -> DataFrame:
        """One materialized row per routed sheet with everything the grid pass needs.

        Columns: versao, file_id, tabela, sheet_id, header_row_idx, labels; per target
        ``<t>_applies``, ``<t>_missing``, ``<t>_collisions``, ``<t>_error``, ``<t>_ok`` and the
        label position of each canonical column ``<t>_<column>``; ``extras`` (labels mapped to
        no core column). Label mapping runs as array functions on each sheet's own row, so
        building the layout needs no shuffle beyond the header search.
        """
        headed = self.routed.join(self._small(self.headers), "sheet_id", "left").withColumn(
            "labels", header_labels(F.col("header_cells"))
        )
        has_header = F.col("header_row_idx").isNotNull()
        labels = F.col("labels")
        cols = []
        for spec in TARGETS:
            names = _mapped_names(labels, spec)
            applies = has_header & (
                F.lit(True) if spec.tabela is None else F.col("tabela") == F.lit(spec.tabela)
            )
            missing = _missing(names, spec.required)
            collisions = _collisions(names)
            error = F.when(F.size(missing) > 0, F.lit("missing_columns")).when(
                F.size(collisions) > 0, F.lit("label_collision")
            )
            cols += [
                applies.alias(f"{spec.name}_applies"),
                F.when(applies, missing).alias(f"{spec.name}_missing"),
                F.when(applies, collisions).alias(f"{spec.name}_collisions"),
                F.when(applies, error).alias(f"{spec.name}_error"),
                (applies & error.isNull()).alias(f"{spec.name}_ok"),
            ]
            for col in _positions(spec):
                at = F.array_position(names, F.lit(col))
                cols.append(F.when(applies & (at > 0), (at - 1).cast("int")).alias(f"{spec.name}_{col}"))
        core_map = label_map_literal(CORE)
        extras = F.filter(
            F.transform(
                labels,
                lambda lab, i: F.when(
                    F.try_element_at(core_map, lab).isNull(),
                    F.struct(i.cast("int").alias("position"), lab.alias("label")),
                ),
            ),
            lambda e: e.isNotNull(),
        )
        lay = headed.select(
            "versao",
            "file_id",
            "tabela",
            "sheet_id",
            "header_row_idx",
            "labels",
            *cols,
            F.coalesce(extras, F.array().cast("array<struct<position:int,label:string>>")).alias("extras"),
        )
        return materialize(lay)

    @cached_property
    def label_map(self) -> DataFrame:
        """``sheet_id, tabela, target, position, label, canonical`` per sheet label and target."""
        lay = self.layout.where(F.col("header_row_idx").isNotNull())
        per_target = F.filter(
            F.array(
                *[
                    F.when(F.col(f"{spec.name}_applies"), F.lit(spec.sheet_target))
                    for spec in TARGETS
                ]
            ),
            lambda t: t.isNotNull(),
        )
        exploded = lay.select(
            "sheet_id", "tabela", "labels", F.explode(per_target).alias("target")
        ).select("sheet_id", "tabela", "target", F.posexplode("labels").alias("position", "label"))
        canonical = F.coalesce(
            *[
                F.when(F.col("target") == spec.sheet_target, F.try_element_at(label_map_literal(spec), F.col("label")))
                for spec in TARGETS
            ]
        )
        return exploded.select(
            "sheet_id",
            "tabela",
            "target",
            F.col("position").cast("int").alias("position"),
            "label",
            canonical.alias("canonical"),
        )

    @cached_property
    def requirements(self) -> DataFrame:
        """``sheet_id, target, missing, collisions, error`` per routed sheet and target."""
        lay = self.layout
        rows = F.filter(
            F.array(
                *[
                    F.when(
                        F.col(f"{spec.name}_applies"),
                        F.struct(
                            F.lit(spec.sheet_target).alias("target"),
                            F.col(f"{spec.name}_missing").alias("missing"),
                            F.col(f"{spec.name}_collisions").alias("collisions"),
                            F.col(f"{spec.name}_error").alias("error"),
                        ),
                    )
                    for spec in TARGETS
                ]
            ),
            lambda r: r.isNotNull(),
        )
        return lay.select("sheet_id", F.inline(rows))

    def rows(self) -> DataFrame:
        """Grid rows below their sheet's header, with layout columns and ``cells``.

        Copies of a grid row are still present; callers project first and then
        ``dedupe_grid_rows``.
        """
        lay = self.layout.where(F.col("header_row_idx").isNotNull())
        lay = bounded_broadcast(lay) if self._routed_is_small else lay
        return self.grid.join(lay, "sheet_id").where(F.col("row_idx") > F.col("header_row_idx"))

    def values(self) -> DataFrame:
        """``rows`` with ``values`` for ``cells``: the first ``len(labels)``, missing ones null."""
        values = F.transform("labels", lambda _, i: F.get(F.col("cells"), i))
        return self.rows().withColumn("values", values).drop("cells")

    def kept_rows(self) -> DataFrame:
        """``rows`` whose code cell (the first) is not blank.

        Labels have the positions of their cells, so columns are read from ``cells`` directly,
        which is much faster than building ``values`` for every row.
        """
        first = F.get(F.col("cells"), 0)
        return self.rows().where(first.isNotNull() & (strip_ws(first) != F.lit("")))


def position_value(spec: TargetSpec, col: str) -> Column:
    """The value under the label mapped to ``col`` for ``spec``; null when there is none."""
    return F.get(F.col("cells"), F.col(f"{spec.name}_{col}"))


def header_locate(layout: SheetLayout) -> DataFrame:
    return layout.layout.select(
        "sheet_id",
        "header_row_idx",
        F.when(F.col("header_row_idx").isNull(), F.lit("no_header")).alias("error"),
    )


def header_apply(layout: SheetLayout) -> DataFrame:
    return dedupe_grid_rows(layout.values().select("sheet_id", "row_idx", "labels", "values"))


def drop_blank_keys(layout: SheetLayout) -> DataFrame:
    return dedupe_grid_rows(
        layout.kept_rows().select(
            "sheet_id", "row_idx", F.get(F.col("cells"), 0).alias("codigo")
        )
    )


def map_labels(layout: SheetLayout) -> DataFrame:
    return layout.label_map.select("sheet_id", "target", "position", "label", "canonical")


def require_columns(layout: SheetLayout) -> DataFrame:
    return layout.requirements


def sheet_label_profile(layout: SheetLayout) -> DataFrame:
    """Distinct header label lists with how many sheets, tables and releases use each."""
    lay = layout.layout.where(F.col("header_row_idx").isNotNull())
    return lay.groupBy("labels").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.array_sort(F.collect_set("tabela")).alias("tables"),
        F.array_sort(F.collect_set("versao")).alias("releases"),
    )


