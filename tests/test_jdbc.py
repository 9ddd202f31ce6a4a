from termvault.sources.jdbc import merge_statement
from termvault.spec import MEDICAMENTO


def test_merge_statement_updates_non_key_columns_and_inserts_all():
    sql = merge_statement("tuss_medicamento", "tuss_medicamento_buffer_x", MEDICAMENTO)
    assert sql.startswith("MERGE INTO tuss_medicamento t USING tuss_medicamento_buffer_x s")
    assert "ON (t.versao = s.versao AND t.tabela = s.tabela AND t.codigo = s.codigo)" in sql
    assert (
        "UPDATE SET apresentacao = s.apresentacao, laboratorio = s.laboratorio, "
        "registro_anvisa = s.registro_anvisa, row_hash = s.row_hash" in sql
    )
    assert "INSERT (versao, tabela, codigo, apresentacao, laboratorio, registro_anvisa, row_hash)" in sql
    assert "DELETE" not in sql
