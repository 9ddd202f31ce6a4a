"""Build small landing tables from Python rows for tests."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import SparkSession

from termvault.sources.tables import Landing

FILES_SCHEMA = (
    "file_id bigint, versao string, rel_path string, file_name string, size_bytes bigint, "
    "modified_at timestamp_ntz"
)
SHEETS_SCHEMA = "sheet_id bigint, file_id bigint, sheet_pos int, sheet_name string"
ROWS_SCHEMA = "sheet_id bigint, row_idx bigint, cells array<string>"

CORE_HEADER = [
    "Código do Termo",
    "Termo",
    "Data de início de vigência",
    "Data de fim de vigência",
    "Data de fim de implantação",
]


def core_sheet(rows, header=None, title_rows=2):
    """Grid rows of a sheet: a title, ``title_rows - 1`` filler rows, the header, then data."""
    grid = [(0, ["TABELA - CÓDIGOS E TERMOS"])]
    for i in range(1, title_rows):
        grid.append((i, ["Edição", None]))
    grid.append((title_rows, list(header or CORE_HEADER)))
    for i, r in enumerate(rows):
        grid.append((title_rows + 1 + i, list(r)))
    return grid


class LandingBuilder:
    def __init__(self):
        self.files = []
        self.sheets = []
        self.rows = []
        self._ids = itertools.count(1)
        self._clock = dt.datetime(2026, 1, 1, 8, 0, 0)

    def file(self, versao, rel_path, sheets=(), landed=None):
        """Add a file; ``sheets`` is a list of (sheet_name, grid rows)."""
        file_id = next(self._ids)
        self._clock += dt.timedelta(minutes=1)
        name = rel_path.rsplit("/", 1)[-1]
        self.files.append((file_id, versao, rel_path, name, 1000, landed or self._clock))
        for pos, (sheet_name, grid) in enumerate(sheets):
            sheet_id = next(self._ids)
            self.sheets.append((sheet_id, file_id, pos, sheet_name))
            for row_idx, cells in grid:
                self.rows.append((sheet_id, row_idx, cells))
        return file_id

    def build(self, spark: SparkSession) -> Landing:
        return Landing(
            spark.createDataFrame(self.files, FILES_SCHEMA),
            spark.createDataFrame(self.sheets, SHEETS_SCHEMA),
            spark.createDataFrame(self.rows, ROWS_SCHEMA),
        )


def rows_of(df, *cols):
    """Sorted tuples of ``cols`` (all columns when none are given)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
