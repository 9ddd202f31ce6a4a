"""Decoding of workbooks that the tests pack themselves; all texts and codes are made up."""

import datetime as dt
import io
import zipfile

import pytest

from termvault.operators.assemble import staged_release
from termvault.operators.sheets import SheetLayout
from termvault.sources import workbooks as wb
from tests.builders import rows_of

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
FILES = "file_id bigint, versao string, rel_path string, file_name string, landed_at timestamp, content binary"
STYLES = (
    f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="171" formatCode="0.0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>'
)


def packed(sheets, texts="", properties=""):
    """A workbook of (name, XML of its rows); parts are numbered against the order of tabs."""
    rels = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    parts = {"_rels/.rels": f'{rels}<Relationship Id="a" Type="{LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'}
    links = f'<Relationship Id="s" Type="{LINKS}/styles" Target="styles.xml"/>'
    links += f'<Relationship Id="t" Type="{LINKS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    tabs = ""
    for i, (name, rows) in enumerate(sheets):
        part = f"worksheets/sheet{len(sheets) - i}.xml"
        links += f'<Relationship Id="r{i}" Type="{LINKS}/worksheet" Target="{part}"/>'
        tabs += f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
        parts[f"xl/{part}"] = f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>"
    parts["xl/workbook.xml"] = f'<workbook {MAIN} xmlns:r="{LINKS}"><workbookPr {properties}/><sheets>{tabs}</sheets></workbook>'
    parts["xl/_rels/workbook.xml.rels"] = f"{rels}{links}</Relationships>"
    parts["xl/styles.xml"] = STYLES
    parts["xl/sharedStrings.xml"] = f"<sst {MAIN}>{texts}</sst>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def inline(rows, first=1):
    """XML of rows of plain texts; a null is a cell left out."""
    cells = (
        "".join(f'<c r="{chr(65 + k)}{n}" t="inlineStr"><is><t>{c}</t></is></c>' for k, c in enumerate(row) if c is not None)
        for n, row in enumerate(rows, first)
    )
    return "".join(f'<row r="{n}">{c}</row>' for n, c in enumerate(cells, first))


def landed(spark, files):
    rows = [
        (i, "209901", path, path.rsplit("/", 1)[-1], dt.datetime(2099, 1, day), content)
        for i, path, day, content in files
    ]
    return spark.createDataFrame(rows, FILES)


def test_cells_of_every_kind_become_text(spark):
    texts = (
        '<si><t xml:space="preserve"> 007 </t></si>'
        "<si><r><t>Pla</t></r><r><rPr><b/></rPr><t>ca</t></r><rPh><t>x</t></rPh></si><si><t>a_x0009_b</t></si>"
    )
    rows = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2" s="1"/></row>'
        '<row r="3"><c r="A3" s="1"/></row>'
        '<row r="5"><c r="A5" s="1"><v>41192</v></c><c r="B5" s="2"><v>41192.5</v></c><c r="C5" s="3"><v>2.50</v></c>'
        '<c r="D5"><v>1E+3</v></c><c r="E5"><v>1.5E-7</v></c><c r="F5" t="b"><v>1</v></c><c r="AB5" t="str"><f>A1</f><v>sum</v></c></row>'
        '<row><c t="s"><v>2</v></c><c><f>1+1</f><v>2.0</v></c></row>'
    )
    decoded = wb.decode_workbooks(landed(spark, [(1, "x/TUSS 18.xlsx", 1, packed([("Capa ", ""), ("Tab", rows)], texts))]))
    assert [tuple(r) for r in decoded.grid.orderBy("row_idx").collect()] == [
        (1, 1, "Tab", 1, [" 007 ", None, "Placa"]),
        (1, 1, "Tab", 4, ["2012-10-10 00:00:00", "2012-10-10 12:00:00", "2.5", "1000", "0.00000015", "true", *[None] * 21, "sum"]),
        (1, 1, "Tab", 5, ["a\tb", "2"]),
    ]
    assert rows_of(decoded.sheets) == [(1, 0, "Capa "), (1, 1, "Tab")]


@pytest.mark.parametrize(
    "value, from_1904, text",
    [("1", False, "1900-01-01 00:00:00"), ("61", False, "1900-03-01 00:00:00"), ("0", True, "1904-01-01 00:00:00"),
     ("39730", True, "2012-10-10 00:00:00"), ("1e9", False, "1000000000")],
)
def test_days_of_both_date_systems(value, from_1904, text):
    assert wb.date_text(value, from_1904) == text


def test_last_landings_count_and_broken_workbooks_stop_nothing(spark):
    good = packed([("Tab", inline([["a"]]))])
    broken_sheet = packed([("One", inline([["kept back"]] * 5000)), ("Two", "<row>")])
    files = [
        (1, "x/TUSS 18.xlsx", 1, good), (2, "x/TUSS 18.xlsx", 2, good[:200]), (3, "x/TUSS 20.xlsx", 3, good),
        (4, "x/TUSS 20.xlsx", 3, good), (5, "x/~$TUSS 20.xlsx", 3, b"lock"), (6, "x/TUSS 64 - envio.xlsx", 3, good),
        (7, "x/TUSS 41.xlsx", 1, None), (8, "x/TUSS 42.xlsx", 1, broken_sheet),
    ]
    decoded = wb.decode_workbooks(landed(spark, files))
    assert rows_of(decoded.grid) == [(4, 0, "Tab", 0, ["a"])]
    assert rows_of(decoded.unreadable, "file_id") == [(2,), (7,), (8,)]
    nothing = wb.decode_workbooks(landed(spark, []))
    assert nothing.grid.count() == nothing.sheets.count() == nothing.unreadable.count() == 0


def test_decoded_workbooks_can_be_staged(spark):
    header = ["Código do Termo", "Termo", "Data de início de vigência", "Data de fim de vigência", "Data de fim de implantação"]
    day = '<c r="C4" s="1"><v>41192</v></c></row>'
    term = inline([["01", "Diária"]], first=4).replace("</row>", day)
    book = packed([("Capa", inline([["x"]])), ("Dados", inline([header], first=3) + term)])
    landing = wb.decode_workbooks(landed(spark, [(1, "209901/TUSS 18.xlsx", 1, book)])).landing()
    staged = staged_release(SheetLayout(landing, "209901"))
    assert rows_of(staged.termo, "tabela", "codigo", "inicio_vigencia") == [("18", "01", dt.date(2012, 10, 10))]
