"""Decoding landed ``.xlsx`` workbooks into the grid of text that every later step reads.

Workbooks are decoded on the executors, one at a time per task. A sheet is read row by row and
sent on in small batches, so a task holds one packed workbook and its shared texts, never a
whole sheet.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.session import materialize
from termvault.sources.landing import release_file_scan
from termvault.sources.tables import Landing

DECODED_SCHEMA = (
    "file_id bigint, sheet_pos int, sheet_name string, row_idx bigint, cells array<string>, error string"
)
ROWS_AT_ONCE = 2_000
# What a damaged package, a missing part or broken XML raises.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, IndexError,
    ValueError, NotImplementedError, RuntimeError,
)

# Built-in number formats that show a date or a time of day.
DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
# Parts of a format code that are not date letters: quoted text, conditions, escaped letters.
LITERAL_FORMAT = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def local(name: str) -> str:
    """An XML name without its namespace; there are two sets of namespaces for workbooks."""
    return name.rpartition("}")[2]


def rich_text(element) -> str:
    """The text of a shared or inline string, its formatted pieces joined, without reading aids."""
    pieces = []
    for child in element:
        if local(child.tag) == "t":
            pieces.append(child.text or "")
        elif local(child.tag) == "r":
            pieces += [t.text or "" for t in child if local(t.tag) == "t"]
    return unescaped("".join(pieces))


def unescaped(text: str) -> str:
    """Text with characters that XML can't hold, written as ``_x000B_``, put back."""
    if "_x" not in text:
        return text
    found = ESCAPED_CHARACTER.sub(lambda m: chr(int(m[1], 16)), text)
    return found.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def number_text(value: str) -> str:
    """A stored number without exponent and, if it is whole, without a decimal point."""
    if re.fullmatch(r"-?[0-9]+", value):
        return str(int(value))
    text = format(Decimal(repr(float(value))), "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def date_text(value: str, from_1904: bool) -> str:
    """A stored day number as ``YYYY-MM-DD HH:MM:SS``; numbers that are no day stay numbers."""
    days = float(value)
    if from_1904:
        start = dt.datetime(1904, 1, 1)
    else:  # day 60 is a 29 February 1900 that never was
        start = dt.datetime(1899, 12, 31 if days < 60 else 30)
    try:
        return f"{start + dt.timedelta(seconds=round(days * 86_400)):%Y-%m-%d %H:%M:%S}"
    except OverflowError:
        return number_text(value)


def column_number(reference: str) -> int:
    """The column of a cell such as ``AB12``, from 0."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


class Workbook:
    """An opened package: its sheets in tab order, shared texts and date formats."""

    def __init__(self, content: bytes):
        self.package = zipfile.ZipFile(io.BytesIO(content))
        main = next(t for kind, t in self._related("").values() if kind == "officeDocument")
        parts = self._related(main)
        book = ElementTree.fromstring(self.package.read(main))
        properties = next((e for e in book if local(e.tag) == "workbookPr"), {})
        self.from_1904 = properties.get("date1904", "0") in ("1", "true")
        self.sheets = []  # name and part; charts have tabs, too, but no cells
        for sheet in next(e for e in book if local(e.tag) == "sheets"):
            link = next(v for k, v in sheet.items() if k.startswith("{") and local(k) == "id")
            kind, target = parts[link]
            self.sheets.append((sheet.get("name"), target if kind == "worksheet" else None))
        kinds = dict(parts.values())
        self.texts = list(self._shared_texts(kinds.get("sharedStrings")))
        self.date_styles = self._date_styles(kinds.get("styles"))

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Kind and path of each part that ``part`` links to, by the link's id."""
        folder, name = posixpath.split(part)
        links = ElementTree.fromstring(self.package.read(posixpath.join(folder, "_rels", f"{name}.rels")))
        return {
            e.get("Id"): (
                posixpath.basename(e.get("Type")),
                posixpath.normpath(posixpath.join("/", folder, e.get("Target"))).lstrip("/"),
            )
            for e in links
            if e.get("TargetMode") != "External"
        }

    def _elements(self, part: str, wanted: str) -> Iterator:
        """The elements of one name in a part, each forgotten once the next is asked for."""
        with self.package.open(part) as stream:
            above = []
            for event, element in ElementTree.iterparse(stream, ("start", "end")):
                if event == "start":
                    above.append(element)
                    continue
                above.pop()
                if local(element.tag) == wanted:
                    yield element
                    above[-1].remove(element)

    def _shared_texts(self, part: str | None) -> Iterator[str]:
        if part:
            yield from map(rich_text, self._elements(part, "si"))

    def _date_styles(self, part: str | None) -> set[int]:
        """Numbers of the cell styles that show a date."""
        if not part:
            return set()
        styles = {local(e.tag): e for e in ElementTree.fromstring(self.package.read(part))}
        dates = set(DATE_FORMATS)
        for e in styles.get("numFmts", ()):
            shown = LITERAL_FORMAT.sub("", e.get("formatCode", "")).lower()
            own = int(e.get("numFmtId"))
            (dates.add if re.search("[dmyhs]", shown) else dates.discard)(own)
        formats = [int(e.get("numFmtId", 0)) for e in styles.get("cellXfs", ())]
        return {i for i, f in enumerate(formats) if f in dates}

    def _cell_text(self, cell) -> str | None:
        kind = cell.get("t", "n")
        parts = {local(e.tag): e for e in cell}
        if kind == "inlineStr":
            return rich_text(parts["is"]) if "is" in parts else None
        if "v" not in parts:
            return None
        value = parts["v"].text or ""
        if kind == "s":
            return self.texts[int(value)]
        if kind == "b":
            return "true" if value.strip() in ("1", "true") else "false"
        if kind == "d":
            return f"{dt.datetime.fromisoformat(value).replace(tzinfo=None):%Y-%m-%d %H:%M:%S}"
        if kind != "n":
            return unescaped(value)
        if not value.strip():
            return None
        if int(cell.get("s", 0)) in self.date_styles:
            return date_text(value, self.from_1904)
        return number_text(value.strip())

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        """Number, from 0, and cells of each row that holds a value."""
        number = -1
        for row in self._elements(part, "row"):
            number = int(row.get("r", number + 2)) - 1
            cells: list[str | None] = []
            column = -1
            for cell in row:
                if local(cell.tag) != "c":
                    continue
                column = column_number(cell.get("r")) if cell.get("r") else column + 1
                text = self._cell_text(cell)
                if text is not None:
                    cells += [None] * (column - len(cells))
                    cells.append(text)
            if cells:
                yield number, cells


def decoded_rows(file_id: int, content: bytes | None) -> Iterator[tuple]:
    """Rows of ``DECODED_SCHEMA``: one to name each sheet, then its cells; or an error."""
    try:
        book = Workbook(content or b"")
        for pos, (name, part) in enumerate(book.sheets):
            yield file_id, pos, name, None, None, None
            if part:
                for number, cells in book.rows(part):
                    yield file_id, pos, name, number, cells, None
    except (*UNREADABLE, StopIteration) as error:
        yield file_id, None, None, None, None, f"{type(error).__name__}: {error}"


@dataclass(frozen=True)
class DecodedWorkbooks:
    """``files``: the workbooks that count. ``sheets``: file_id, sheet_pos, sheet_name of all
    their sheets. ``grid``: the same with row_idx and cells, for each row that holds a value.
    ``unreadable``: file_id and error of each workbook that can't be read."""

    files: DataFrame
    sheets: DataFrame
    grid: DataFrame
    unreadable: DataFrame

    def landing(self) -> Landing:
        """The landing tables of these workbooks, from which their releases can be loaded."""
        sheet_id = F.xxhash64("file_id", "sheet_pos").alias("sheet_id")
        return Landing(
            self.files.select(
                "file_id", "versao", "rel_path", "file_name", "size_bytes", F.col("landed_at").alias("modified_at")
            ),
            self.sheets.select(sheet_id, "file_id", "sheet_pos", "sheet_name"),
            self.grid.select(sheet_id, "row_idx", "cells"),
        )


def latest_landings(workbook_files: DataFrame) -> DataFrame:
    """``file_id`` of the last landing of each path whose name is that of a terminology workbook."""
    named = release_file_scan(workbook_files).select("file_id")
    return (
        workbook_files.select("file_id", "rel_path", "landed_at")
        .join(named, "file_id", "left_semi")
        .groupBy("rel_path")
        .agg(F.max(F.struct("landed_at", "file_id")).alias("last"))
        .select("last.file_id")
    )


def decode_workbooks(workbook_files: DataFrame) -> DecodedWorkbooks:
    """Decode the landed workbooks: ``file_id, versao, rel_path, file_name, landed_at, content``.

    Of a path that landed repeatedly only the last landing counts, readable or not. Lock files and
    copies in submission format are left out by name. Cells are text from column A to the last
    one with a value: unchanged texts, dates as ``YYYY-MM-DD HH:MM:SS``, plain numbers, ``true``
    or ``false``, and the stored results of formulas. A workbook that breaks off anywhere gives
    no sheet and no row; it is listed with its error, as is one without content. An empty table
    gives empty results.
    """
    latest = latest_landings(workbook_files)
    counted = workbook_files.join(latest, "file_id", "left_semi")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("file_id", pa.int64()), ("sheet_pos", pa.int32()), ("sheet_name", pa.string()),
                ("row_idx", pa.int64()), ("cells", pa.list_(pa.string())), ("error", pa.string()),
            ]
        )

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)

        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"], strict=True):
                rows = []
                for row in decoded_rows(file_id.as_py(), content.as_py()):
                    rows.append(row)
                    if len(rows) == ROWS_AT_ONCE:
                        yield packed(rows)
                        rows = []
                if rows:
                    yield packed(rows)

    decoded = materialize(
        counted.select("file_id", "content").repartition("file_id").mapInArrow(decode, DECODED_SCHEMA)
    )
    unreadable = decoded.where("error is not null").select("file_id", "error")
    sound = decoded.where("error is null").join(unreadable, "file_id", "left_anti")
    return DecodedWorkbooks(
        counted.withColumn("size_bytes", F.octet_length("content").cast("bigint")).drop("content"),
        sound.where("row_idx is null").select("file_id", "sheet_pos", "sheet_name"),
        sound.where("row_idx is not null").select("file_id", "sheet_pos", "sheet_name", "row_idx", "cells"),
        unreadable,
    )
