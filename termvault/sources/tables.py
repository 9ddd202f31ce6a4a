"""Reading the landing tables and a store export from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termvault.spec import CORE, MEDICAMENTO, OPME


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """The landing zone of releases: file listing, workbook sheets and decoded cell grid.

    ``release_files``: file_id, versao, rel_path, file_name, size_bytes, modified_at.
    ``workbook_sheets``: sheet_id, file_id, sheet_pos, sheet_name.
    ``sheet_rows``: sheet_id, row_idx, cells (array of cell text, nulls for skipped cells).
    """

    release_files: DataFrame
    workbook_sheets: DataFrame
    sheet_rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Landing:
        return cls(
            release_files=read_table(spark, folder, "release_files").select(
                "file_id", "versao", "rel_path", "file_name", "size_bytes", "modified_at"
            ),
            workbook_sheets=read_table(spark, folder, "workbook_sheets").select(
                "sheet_id", "file_id", "sheet_pos", "sheet_name"
            ),
            sheet_rows=read_table(spark, folder, "sheet_rows").select(
                "sheet_id", "row_idx", "cells"
            ),
        )


@dataclass(frozen=True)
class StoreTables:
    """The three tables of a serving store: core terms, drug and device attributes."""

    termo: DataFrame
    medicamento: DataFrame
    opme: DataFrame

    def get(self, name: str) -> DataFrame:
        return {"termo": self.termo, "medicamento": self.medicamento, "opme": self.opme}[name]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> StoreTables:
        """Read a store export: ``stored_terms``, ``stored_medicamento``, ``stored_opme``."""
        return cls(
            termo=read_table(spark, folder, "stored_terms").select(*CORE.columns),
            medicamento=read_table(spark, folder, "stored_medicamento").select(
                *MEDICAMENTO.columns
            ),
            opme=read_table(spark, folder, "stored_opme").select(*OPME.columns),
        )
