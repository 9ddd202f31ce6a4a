from pyspark.sql import functions as F

from termvault.sources import landing as land
from tests.builders import LandingBuilder, rows_of

V = "202601"

# File, sheets, status in the inventory, data sheets and tables. Names are made up.
LANDED = [
    ("TUSS 87 honorários.xlsx", ["CAPA geral", "Folha1"], "routed", ["Folha1"], ["87"]),
    ("lote/TUSS 019 avulso.xlsx", ["Dados", " Indice "], "routed", ["Dados"], ["019"]),
    ("lote/TUSS 19 abril.xlsx", ["Peças e placas"], "routed", ["Peças e placas"], ["19"]),
    ("lote/TUSS 19 maio.xlsx", ["Peças"], "routed", ["Peças"], ["19"]),
    (
        "Demais terminologias (republicada).xlsx",
        ["Tab 7 antiga", "Nova Lista de Terminologias 2", "Tab 41", "ÍNDICE"],
        "routed",
        ["Tab 7 antiga", "Tab 41"],
        ["41", "7"],
    ),
    ("~$TUSS 19 maio.xlsx", ["Tab 5"], "lock", [], []),
    ("lote/guia TUSS 64.xlsx", ["Tab 41"], "submission", [], []),
    ("notas.txt", [], "not_workbook", [], []),
    ("sem número.xlsx", ["Folha1"], "rejected", ["Folha1"], []),
]


def _landing(spark, wanted=lambda status: True):
    b = LandingBuilder()
    for path, sheets, status, _, _ in LANDED:
        if wanted(status):
            b.file(V, f"{V}/{path}", [(name, []) for name in sheets])
    return b.build(spark)


def test_each_file_is_used_ignored_or_rejected(spark):
    lnd = _landing(spark)
    found = {r["rel_path"]: r for r in land.release_inventory(lnd.release_files, lnd.workbook_sheets).collect()}
    candidates = {r["rel_path"] for r in land.release_file_scan(lnd.release_files).collect()}
    sheets = rows_of(land.data_sheet_catalog(lnd.release_files, lnd.workbook_sheets), "sheet_name")
    for path, _, status, _, tables in LANDED:
        row = found[f"{V}/{path}"]
        assert row["status"] == status, path
        assert (row["tables"] or []) == tables, path
        assert (f"{V}/{path}" in candidates) == (status in ("routed", "rejected")), path
    assert sheets == sorted(((name,) for row in LANDED for name in row[3]), key=repr)


def test_tables_are_processed_by_number(spark):
    lnd = _landing(spark, wanted="routed".__eq__)
    order = land.source_order(lnd.release_files, lnd.workbook_sheets).orderBy("ord").collect()
    assert [(r["ord"], r["tabela"]) for r in order] == list(enumerate(["7", "019", "19", "19", "41", "87"], 1))


def test_routing_errors(spark):
    b = LandingBuilder()
    b.file(V, f"{V}/TUSS 18 - x.xlsx", [("Capa", []), ("Tab 18", []), ("Tab 18 (2)", [])])
    b.file(V, f"{V}/rascunho.xlsx", [("Plan1", [])])
    b.file(V, f"{V}/TUSS - Demais terminologias.xlsx", [("Tab 25", []), ("Resumo", [])])
    b.file(V, f"{V}/TUSS 22 - vazio.xlsx", [("Capa", [])])
    b.file("202699", "202699/TUSS 18 - so erro.xlsx", [("A", []), ("B", [])])
    lnd = b.build(spark)
    routing = land.source_routing(lnd.release_files, lnd.workbook_sheets)
    errors = sorted(r["error"] for r in routing.where(F.col("error").isNotNull()).collect())
    assert errors == ["file_name", "no_sources", "sheet_count", "sheet_count", "sheet_count", "sheet_name"]
    routed = rows_of(routing.where(F.col("error").isNull()), "versao", "tabela")
    assert routed == [(V, "25")]
    no_sources = routing.where(F.col("error") == "no_sources").first()
    assert no_sources["versao"] == "202699" and no_sources["file_id"] is None


def test_table_number_stays_text_and_fanout(spark):
    b = LandingBuilder()
    b.file(V, f"{V}/TUSS 019 - x.xlsx", [("Capa", []), ("Dados", [])])
    b.file(V, f"{V}/TUSS 20 - farmacos.xlsx", [("Tab 20", [])])
    b.file(V, f"{V}/TUSS 19 - p1.xlsx", [("Itens 1", [])])
    b.file(V, f"{V}/TUSS 19 - p2.xlsx", [("Itens 2", [])])
    lnd = b.build(spark)
    fan = rows_of(land.extension_fanout(lnd.release_files, lnd.workbook_sheets), "tabela", "target", "sheets")
    assert fan == [("019", "core", 1), ("19", "core", 2), ("19", "opme", 2), ("20", "core", 1), ("20", "medicamento", 1)]
    order = land.source_order(lnd.release_files, lnd.workbook_sheets).orderBy("ord")
    assert [r["tabela"] for r in order.collect()] == ["019", "19", "19", "20"]
