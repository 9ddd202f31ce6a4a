import datetime as dt

from pyspark.sql import functions as F

from termvault.operators import assemble as asm
from termvault.operators import normalize as nrm
from termvault.operators import sheets as sh
from tests.builders import CORE_HEADER, LandingBuilder, core_sheet, rows_of

V = "202601"
D = "2012-10-10"
OPME_COLUMNS = ("codigo", "modelo", "fabricante", "registro_anvisa", "classe_risco", "nome_tecnico")


def _layout(spark, b):
    return sh.SheetLayout(b.build(spark))


def test_header_search_covers_eight_rows_only(spark):
    b = LandingBuilder()
    # Seven note rows with gaps in row numbers, then the header as the 8th present row.
    eighth = [(i * 3, [f"nota {i}"]) for i in range(7)] + [(40, CORE_HEADER), (41, ["01", "A", None, None, None])]
    ninth = [(i * 3, [f"nota {i}"]) for i in range(8)] + [(40, CORE_HEADER), (41, ["01", "A", None, None, None])]
    b.file(V, f"{V}/TUSS 18 - a.xlsx", [("Tab 18", eighth)])
    b.file(V, f"{V}/TUSS 22 - b.xlsx", [("Tab 22", ninth)])
    lay = _layout(spark, b)
    found = {r["header_row_idx"]: r["error"] for r in sh.header_locate(lay).collect()}
    assert found == {40: None, None: "no_header"}


def test_header_marker_is_case_sensitive_and_untrimmed(spark):
    b = LandingBuilder()
    b.file(V, f"{V}/TUSS 18 - a.xlsx", [("Tab 18", [(0, [" Código do Termo"]), (1, ["código"]), (2, CORE_HEADER)])])
    lay = _layout(spark, b)
    assert sh.header_locate(lay).first()["header_row_idx"] == 2


def test_labels_stop_at_first_null_and_are_trimmed(spark):
    b = LandingBuilder()
    header = ["Código do Termo ", "Termo ", "Data de início de vigência", None, "Data de fim de vigência"]
    b.file(V, f"{V}/TUSS 18 - a.xlsx", [("Tab 18", core_sheet([["01", "A", "2012-01-01", "x", "y"]], header))])
    lay = _layout(spark, b)
    applied = sh.header_apply(lay).first()
    assert applied["labels"] == ["Código do Termo", "Termo", "Data de início de vigência"]
    assert applied["values"] == ["01", "A", "2012-01-01"]
    req = sh.require_columns(lay).first()
    assert req["missing"] == ["fim_vigencia", "fim_implantacao"] and req["error"] == "missing_columns"


def test_collision_and_wrong_registration_label(spark):
    b = LandingBuilder()
    both = ["Código do Termo", "Termo", "Grupo", *CORE_HEADER[2:]]
    b.file(V, f"{V}/TUSS 18 - a.xlsx", [("Tab 18", core_sheet([["01", "A", "G", None, None, None]], both))])
    drug = [*CORE_HEADER, "Apresentação", "Laboratório", "Registro Anvisa"]
    b.file(V, f"{V}/TUSS 20 - b.xlsx", [("Tab 20", core_sheet([["77", "X", None, None, None, "Gotas", "Oficina Um", "123"]], drug))])
    lay = _layout(spark, b)
    req = {(r["target"], r["error"]) for r in sh.require_columns(lay).collect()}
    assert ("core", "label_collision") in req
    assert ("medicamento", None) in req
    med = nrm.normalize_medicamento(lay).first()
    assert (med["codigo"], med["apresentacao"], med["laboratorio"], med["registro_anvisa"]) == ("77", "Gotas", "Oficina Um", None)
    assert nrm.normalize_core(lay).where(F.col("codigo") == "01").count() == 0


def test_blank_codes_dropped_text_kept_untrimmed(spark):
    b = LandingBuilder()
    data = [
        ["0081 ", "\tBETA ", "2012-10-10 00:00:00", None, ""],
        [None, "continuação", None, None, None],
        ["", "vazio", None, None, None],
        ["\t", "tab", None, None, None],
        [" ", "nbsp", None, None, None],
        ["Nota 1: texto de rodapé"],
        [" 07", "ESPAÇO", "2013-1-5", "2014-02-30", "10/10/2012"],
    ]
    grid = core_sheet(data)
    grid.append(grid[3])  # the first data row delivered twice
    b.file(V, f"{V}/TUSS 18 - a.xlsx", [("Tab 18", grid)])
    lay = _layout(spark, b)
    core = {r["codigo"]: r for r in nrm.normalize_core(lay).collect()}
    assert sorted(core) == [" 07", "0081 ", "Nota 1: texto de rodapé"]
    assert core["0081 "]["termo"] == "\tBETA "
    assert core["0081 "]["inicio_vigencia"] == dt.date(2012, 10, 10)
    assert core["0081 "]["fim_implantacao"] is None
    assert core["Nota 1: texto de rodapé"]["termo"] is None
    assert core[" 07"]["inicio_vigencia"] == dt.date(2013, 1, 5)
    unparsed = rows_of(nrm.unparsed_date_cells(lay), "codigo", "column", "raw")
    assert unparsed == [(" 07", "fim_implantacao", "10/10/2012"), (" 07", "fim_vigencia", "2014-02-30")]


def test_extra_attributes_and_optional_description(spark):
    b = LandingBuilder()
    header = ["Código do Termo", "Termo", "Sigla", *CORE_HEADER[2:], "Observações"]
    b.file(V, f"{V}/TUSS 59 - a.xlsx", [("Tab 59", core_sheet([
        ["1", "UM", "U", None, None, None, None],
        ["2", "DOIS", None, None, None, None, "ver nota"],
    ], header))])
    lay = _layout(spark, b)
    extras = {r["codigo"]: r["atributos"] for r in nrm.extra_attributes(lay).collect()}
    assert extras == {"1": {"Sigla": "U"}, "2": {"Observações": "ver nota"}}
    assert [r["descricao"] for r in nrm.fill_optional(lay).collect()] == [None, None]


def test_a_code_in_two_workbooks_stays_twice(spark):
    # Each workbook names its columns in its own way and order.
    b = LandingBuilder()
    b.file(V, f"{V}/TUSS 19 abril.xlsx", [("Placas", core_sheet(
        [["77", "III", "Placa fina", "P-1", "Placa"]], ["Código do Termo", "Classe de Risco", "Termo", "Modelo", "NOME TÉCNICO", *CORE_HEADER[2:]]))])
    b.file(V, f"{V}/TUSS 19 maio.xlsx", [("Placas", core_sheet(
        [["77", "Placa fina", D, None, None, "Oficina"], ["78", "Pino", D]], [*CORE_HEADER, "Fabricante"]))])
    lay = sh.SheetLayout(b.build(spark), V)
    assert rows_of(nrm.union_parts(lay), "tabela", "codigo", "termo") == [
        ("19", "77", "Placa fina"), ("19", "77", "Placa fina"), ("19", "78", "Pino")]
    assert rows_of(nrm.normalize_opme(lay), *OPME_COLUMNS) == [
        ("77", "P-1", None, None, "III", "Placa"), ("77", None, "Oficina", None, None, None), ("78", None, None, None, None, None)]
    staged = asm.staged_release(lay)
    assert rows_of(staged.opme, "versao", "tabela", "codigo", "modelo") == [
        (V, "19", "77", "P-1"), (V, "19", "77", None), (V, "19", "78", None)]
    assert staged.medicamento.count() == 0
