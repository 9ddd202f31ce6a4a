"""DuckDB reference SQL for the jobs in ``termvault.jobs``.

Each constant states, in plain SQL over the folder's tables registered as views under their
names, what the job of the same name returns with its default parameters. The statements are
deliberately direct (a row-number window for the header search, whole-table joins) so they
check the Spark plans independently. Tests run both and compare the rows as bags.
"""

from __future__ import annotations

from termvault.functions.text import LABEL_WHITESPACE, WHITESPACE
from termvault.jobs import (
    CHECKED_RELEASE,
    DIFF_FROM,
    DIFF_TO,
    LOADABLE_RELEASE,
    NEW_RELEASE,
    REPORT_DAY,
)
from termvault.spec import CORE, MEDICAMENTO, OPME


def _chars(text: str) -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in text) + ")"


_WS = _chars(WHITESPACE)
_LWS = _chars(LABEL_WHITESPACE)
_DAY = f"DATE '{REPORT_DAY.isoformat()}'"

ACTIVE_TERMS_SQL = """
SELECT versao, codigo, termo FROM stored_terms
WHERE tabela = '22' AND fim_vigencia IS NULL
"""

TERM_LOOKUP_SQL = """
SELECT l.lookup_id, t.versao, t.tabela, t.codigo, t.termo, t.descricao
FROM code_lookups l JOIN stored_terms t ON l.tabela = t.tabela AND l.codigo = t.codigo
"""

CORE_JOIN_MEDICAMENTO_SQL = """
SELECT t.versao, t.codigo, t.termo, m.apresentacao, m.laboratorio
FROM stored_terms t JOIN stored_medicamento m
  ON t.versao = m.versao AND t.tabela = m.tabela AND t.codigo = m.codigo
"""

CORE_JOIN_OPME_SQL = """
SELECT t.versao, t.codigo, t.termo, o.modelo, o.fabricante, o.registro_anvisa,
       o.classe_risco, o.nome_tecnico
FROM stored_terms t JOIN stored_opme o
  ON t.versao = o.versao AND t.tabela = o.tabela AND t.codigo = o.codigo
"""

TERMS_PER_TABLE_SQL = """
SELECT tabela, count(*) AS terms FROM stored_terms GROUP BY tabela ORDER BY terms DESC
"""

TERMS_PER_RELEASE_TABLE_SQL = """
SELECT versao, tabela, count(*) AS terms FROM stored_terms GROUP BY versao, tabela
"""

END_DATE_SHARE_SQL = """
SELECT versao, tabela, count(*) AS terms, count(fim_vigencia) AS ended,
       count(fim_vigencia)::DOUBLE / count(*)::DOUBLE AS share
FROM stored_terms GROUP BY versao, tabela
"""

LATEST_RELEASE_TERMS_SQL = """
SELECT versao, tabela, codigo, termo, inicio_vigencia, fim_vigencia FROM stored_terms
WHERE versao = (SELECT max(versao) FROM stored_terms)
"""

TERMS_VALID_ON_REPORT_DAY_SQL = f"""
SELECT versao, tabela, codigo, termo, inicio_vigencia, fim_vigencia FROM stored_terms
WHERE inicio_vigencia <= {_DAY} AND (fim_vigencia IS NULL OR fim_vigencia >= {_DAY})
"""

CURRENT_VALID_TERMS_SQL = f"""
SELECT versao, tabela, codigo, termo, inicio_vigencia, fim_vigencia FROM stored_terms
WHERE versao = (SELECT max(versao) FROM stored_terms)
  AND inicio_vigencia <= {_DAY} AND (fim_vigencia IS NULL OR fim_vigencia >= {_DAY})
"""

DISCONTINUED_CODES_SQL = """
SELECT tabela, codigo, max(versao) AS last_versao, arg_max(termo, versao) AS termo
FROM stored_terms GROUP BY tabela, codigo
HAVING max(versao) <> (SELECT max(versao) FROM stored_terms)
"""

RELEASE_DIFF_SQL = f"""
WITH a AS (SELECT * FROM stored_terms WHERE versao = '{DIFF_FROM}'),
     b AS (SELECT * FROM stored_terms WHERE versao = '{DIFF_TO}')
SELECT coalesce(a.tabela, b.tabela) AS tabela, coalesce(a.codigo, b.codigo) AS codigo,
       CASE WHEN a.codigo IS NULL THEN 'added' WHEN b.codigo IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.row_hash AS hash_a, b.row_hash AS hash_b, a.termo AS termo_a, b.termo AS termo_b
FROM a FULL OUTER JOIN b ON a.tabela = b.tabela AND a.codigo = b.codigo
WHERE a.codigo IS NULL OR b.codigo IS NULL OR a.row_hash IS DISTINCT FROM b.row_hash
"""

RELEASE_CHANGE_SUMMARY_SQL = """
WITH rel AS (SELECT versao, row_number() OVER (ORDER BY versao) AS i
             FROM (SELECT DISTINCT versao FROM stored_terms)),
pairs AS (SELECT x.versao AS from_versao, y.versao AS to_versao FROM rel x JOIN rel y ON y.i = x.i + 1),
a AS (SELECT p.from_versao, p.to_versao, t.tabela, t.codigo, t.row_hash
      FROM pairs p JOIN stored_terms t ON t.versao = p.from_versao),
b AS (SELECT p.from_versao, p.to_versao, t.tabela, t.codigo, t.row_hash
      FROM pairs p JOIN stored_terms t ON t.versao = p.to_versao),
keys AS (
  SELECT coalesce(a.from_versao, b.from_versao) AS from_versao,
         coalesce(a.to_versao, b.to_versao) AS to_versao, coalesce(a.tabela, b.tabela) AS tabela,
         a.codigo AS ca, b.codigo AS cb, a.row_hash AS ha, b.row_hash AS hb
  FROM a FULL OUTER JOIN b
    ON a.from_versao = b.from_versao AND a.tabela = b.tabela AND a.codigo = b.codigo
)
SELECT from_versao, to_versao, tabela,
       count(*) FILTER (WHERE ca IS NULL) AS added,
       count(*) FILTER (WHERE cb IS NULL) AS removed,
       count(*) FILTER (WHERE ca IS NOT NULL AND cb IS NOT NULL AND ha IS DISTINCT FROM hb) AS changed,
       count(*) FILTER (WHERE ca IS NOT NULL AND cb IS NOT NULL AND ha IS NOT DISTINCT FROM hb) AS unchanged
FROM keys GROUP BY from_versao, to_versao, tabela
"""

TERM_VERSION_HISTORY_SQL = """
WITH rel AS (SELECT versao, row_number() OVER (ORDER BY versao) AS i
             FROM (SELECT DISTINCT versao FROM stored_terms)),
r AS (SELECT t.*, rel.i FROM stored_terms t JOIN rel USING (versao)),
marked AS (
  SELECT *, CASE WHEN lag(i) OVER w = i - 1 AND lag(row_hash) OVER w = row_hash THEN 0 ELSE 1 END AS start
  FROM r WINDOW w AS (PARTITION BY tabela, codigo ORDER BY i)
),
runs AS (SELECT *, sum(start) OVER (PARTITION BY tabela, codigo ORDER BY i) AS run FROM marked)
SELECT tabela, codigo, min(versao) AS first_versao, max(versao) AS last_versao,
       any_value(row_hash) AS row_hash, arg_min(termo, i) AS termo, count(*) AS releases
FROM runs GROUP BY tabela, codigo, run
"""

LOOKUP_VALIDITY_AUDIT_SQL = """
WITH latest AS (
  SELECT tabela, codigo, max(versao) AS found_versao,
         arg_max({'termo': termo, 'ini': inicio_vigencia, 'fim': fim_vigencia}, versao) AS r
  FROM stored_terms GROUP BY tabela, codigo
),
l AS (SELECT lookup_id, tabela, codigo, coalesce(as_of_date, CAST(requested_at AS DATE)) AS day
      FROM code_lookups)
SELECT l.lookup_id, l.day, t.found_versao, t.r.termo AS termo,
       CASE WHEN t.found_versao IS NULL THEN NULL
            ELSE t.r.ini IS NOT NULL AND t.r.ini <= l.day AND (t.r.fim IS NULL OR t.r.fim >= l.day)
       END AS valid
FROM l LEFT JOIN latest t ON l.tabela = t.tabela AND l.codigo = t.codigo
"""


def _hash(cols, alias="") -> str:
    parts = [f"coalesce(trim(CAST({alias}{c} AS VARCHAR), {_WS}), '__NULL__')" for c in cols]
    return f"sha256(concat_ws(chr(31), {', '.join(parts)}))"


STORED_HASH_MISMATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS target, versao, tabela, codigo, row_hash, {_hash(spec.hashed)} AS expected "
    f"FROM {table} WHERE row_hash IS DISTINCT FROM {_hash(spec.hashed)}"
    for spec, table in ((CORE, "stored_terms"), (MEDICAMENTO, "stored_medicamento"), (OPME, "stored_opme"))
)

STORE_INTEGRITY_AUDIT_SQL = """
SELECT 'termo' AS target, versao, tabela, codigo, 'not_null' AS violation FROM stored_terms
WHERE versao IS NULL OR tabela IS NULL OR codigo IS NULL OR termo IS NULL OR row_hash IS NULL
UNION ALL SELECT 'medicamento', versao, tabela, codigo, 'not_null' FROM stored_medicamento
WHERE versao IS NULL OR tabela IS NULL OR codigo IS NULL OR row_hash IS NULL
UNION ALL SELECT 'opme', versao, tabela, codigo, 'not_null' FROM stored_opme
WHERE versao IS NULL OR tabela IS NULL OR codigo IS NULL OR row_hash IS NULL
UNION ALL SELECT 'termo', versao, tabela, codigo, 'primary_key' FROM stored_terms
GROUP BY versao, tabela, codigo HAVING count(*) > 1
UNION ALL SELECT 'medicamento', versao, tabela, codigo, 'primary_key' FROM stored_medicamento
GROUP BY versao, tabela, codigo HAVING count(*) > 1
UNION ALL SELECT 'opme', versao, tabela, codigo, 'primary_key' FROM stored_opme
GROUP BY versao, tabela, codigo HAVING count(*) > 1
UNION ALL SELECT 'medicamento', m.versao, m.tabela, m.codigo, 'foreign_key' FROM stored_medicamento m
WHERE NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.versao = m.versao AND t.tabela = m.tabela AND t.codigo = m.codigo)
UNION ALL SELECT 'opme', o.versao, o.tabela, o.codigo, 'foreign_key' FROM stored_opme o
WHERE NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.versao = o.versao AND t.tabela = o.tabela AND t.codigo = o.codigo)
"""

# Landing: candidate files, data sheets and routing, shared by the statements below.
_LANDING_CTES = f"""
files AS (
  SELECT * FROM release_files
  WHERE suffix(file_name, '.xlsx') AND NOT prefix(file_name, '~$') AND NOT contains(file_name, 'TUSS 64')
),
catalog AS (
  SELECT f.versao, s.file_id, s.sheet_id, s.sheet_pos, s.sheet_name
  FROM workbook_sheets s JOIN files f ON s.file_id = f.file_id
  WHERE NOT (prefix(lower(trim(s.sheet_name, {_LWS})), 'capa')
             OR lower(trim(s.sheet_name, {_LWS})) IN ('índice', 'indice')
             OR contains(lower(trim(s.sheet_name, {_LWS})), 'lista de terminologias'))
),
multi AS (
  SELECT c.versao, c.file_id, c.sheet_id,
         nullif(regexp_extract(c.sheet_name, 'Tab ([0-9]+)', 1), '') AS tabela
  FROM catalog c JOIN files f ON c.file_id = f.file_id
  WHERE contains(f.file_name, 'Demais terminologias')
),
per_file AS (SELECT file_id, count(*) AS n, min(sheet_id) AS only_sheet FROM catalog GROUP BY file_id),
single AS (
  SELECT f.versao, f.file_id, p.n, p.only_sheet,
         nullif(regexp_extract(f.file_name, 'TUSS ([0-9]+)', 1), '') AS digits
  FROM files f LEFT JOIN per_file p ON f.file_id = p.file_id
  WHERE NOT contains(f.file_name, 'Demais terminologias')
),
routed_rows AS (
  SELECT versao, file_id, sheet_id, tabela, CASE WHEN tabela IS NULL THEN 'sheet_name' END AS error
  FROM multi
  UNION ALL
  SELECT versao, file_id,
         CASE WHEN coalesce(n, 0) = 1 AND digits IS NOT NULL THEN only_sheet END,
         CASE WHEN coalesce(n, 0) = 1 AND digits IS NOT NULL THEN digits END,
         CASE WHEN coalesce(n, 0) <> 1 THEN 'sheet_count' WHEN digits IS NULL THEN 'file_name' END
  FROM single
),
routing AS (
  SELECT * FROM routed_rows
  UNION ALL
  SELECT DISTINCT versao, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR, 'no_sources' FROM release_files
  WHERE versao NOT IN (SELECT versao FROM routed_rows WHERE error IS NULL)
),
routed AS (SELECT versao, file_id, sheet_id, tabela FROM routing WHERE error IS NULL)
"""

RELEASE_FILE_SCAN_SQL = f"WITH {_LANDING_CTES} SELECT versao, file_id, rel_path, file_name FROM files"

DATA_SHEET_CATALOG_SQL = f"WITH {_LANDING_CTES} SELECT * FROM catalog"

SOURCE_ROUTING_SQL = f"WITH {_LANDING_CTES} SELECT versao, file_id, sheet_id, tabela, error FROM routing"

SOURCE_ORDER_SQL = f"""WITH {_LANDING_CTES}
SELECT r.versao, r.sheet_id, r.tabela, s.sheet_name, f.rel_path,
       CAST(row_number() OVER (PARTITION BY r.versao
            ORDER BY CAST(r.tabela AS HUGEINT), s.sheet_name, f.rel_path, r.sheet_id) AS INTEGER) AS ord
FROM routed r JOIN workbook_sheets s ON r.sheet_id = s.sheet_id
JOIN release_files f ON r.file_id = f.file_id
"""

EXTENSION_FANOUT_SQL = f"""WITH {_LANDING_CTES},
t AS (SELECT versao, tabela, count(*) AS sheets FROM routed GROUP BY versao, tabela)
SELECT versao, tabela, 'core' AS target, sheets FROM t
UNION ALL SELECT versao, tabela, 'medicamento', sheets FROM t WHERE tabela = '20'
UNION ALL SELECT versao, tabela, 'opme', sheets FROM t WHERE tabela = '19'
"""

RELEASE_INVENTORY_SQL = f"""WITH {_LANDING_CTES}
SELECT f.versao, f.file_id, f.rel_path,
  CASE WHEN prefix(f.file_name, '~$') THEN 'lock'
       WHEN contains(f.file_name, 'TUSS 64') THEN 'submission'
       WHEN NOT suffix(f.file_name, '.xlsx') THEN 'not_workbook'
       WHEN f.file_id IN (SELECT file_id FROM routing WHERE error IS NOT NULL AND file_id IS NOT NULL) THEN 'rejected'
       ELSE 'routed' END AS status,
  CASE WHEN prefix(f.file_name, '~$') OR contains(f.file_name, 'TUSS 64')
            OR NOT suffix(f.file_name, '.xlsx') THEN NULL
       ELSE (SELECT count(*) FROM catalog c WHERE c.file_id = f.file_id) END AS data_sheets,
  coalesce((SELECT list_sort(list(DISTINCT r.tabela)) FROM routed r WHERE r.file_id = f.file_id),
           []::VARCHAR[]) AS tables
FROM release_files f
"""

# Sheets: header search over the eight lowest rows, labels, mapping and requirements.
_LABEL_ROWS = ", ".join(
    f"('{spec.sheet_target}', '{label}', '{col}')" for spec in (CORE, MEDICAMENTO, OPME) for label, col in spec.labels
)

_SHEET_CTES = f"""{_LANDING_CTES},
grid AS (SELECT DISTINCT g.sheet_id, g.row_idx, g.cells FROM sheet_rows g JOIN routed r ON g.sheet_id = r.sheet_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY row_idx) AS rn FROM grid),
hdr AS (SELECT sheet_id, min(row_idx) AS header_row_idx FROM ranked
        WHERE rn <= 8 AND prefix(cells[1], 'Código') GROUP BY sheet_id),
headers AS (SELECT r.sheet_id, h.header_row_idx,
                   CASE WHEN h.header_row_idx IS NULL THEN 'no_header' END AS error
            FROM routed r LEFT JOIN hdr h ON r.sheet_id = h.sheet_id),
labels AS (
  SELECT g.sheet_id, h.header_row_idx,
         list_transform(g.cells[1:coalesce(list_position(list_transform(g.cells, lambda x: x IS NULL), true) - 1, len(g.cells))],
                        lambda x: trim(x, {_LWS})) AS labels
  FROM grid g JOIN hdr h ON g.sheet_id = h.sheet_id AND g.row_idx = h.header_row_idx
),
targets AS (
  SELECT r.sheet_id, r.tabela, 'core' AS target FROM routed r
  UNION ALL SELECT sheet_id, tabela, 'medicamento' FROM routed WHERE tabela = '20'
  UNION ALL SELECT sheet_id, tabela, 'opme' FROM routed WHERE tabela = '19'
),
dict(target, label, canonical) AS (VALUES {_LABEL_ROWS}),
positions AS (
  SELECT l.sheet_id, t.target, i - 1 AS position, l.labels[i] AS label
  FROM labels l JOIN targets t ON l.sheet_id = t.sheet_id, range(1, len(l.labels) + 1) AS r(i)
),
mapped AS (
  SELECT p.sheet_id, p.target, CAST(p.position AS INTEGER) AS position, p.label, d.canonical
  FROM positions p LEFT JOIN dict d ON p.target = d.target AND p.label = d.label
),
names AS (SELECT sheet_id, target, coalesce(canonical, label) AS name FROM mapped),
required(target, name, k) AS (VALUES ('core', 'codigo', 1), ('core', 'termo', 2),
  ('core', 'inicio_vigencia', 3), ('core', 'fim_vigencia', 4), ('core', 'fim_implantacao', 5),
  ('medicamento', 'codigo', 1), ('opme', 'codigo', 1)),
sheet_targets AS (SELECT DISTINCT sheet_id, target FROM mapped),
missing AS (
  SELECT st.sheet_id, st.target, list(q.name ORDER BY q.k) AS missing
  FROM sheet_targets st JOIN required q ON st.target = q.target
  WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.sheet_id = st.sheet_id AND n.target = st.target AND n.name = q.name)
  GROUP BY st.sheet_id, st.target
),
collided AS (
  SELECT sheet_id, target, list_sort(list(name)) AS collisions FROM (
    SELECT sheet_id, target, name FROM names GROUP BY sheet_id, target, name HAVING count(*) > 1)
  GROUP BY sheet_id, target
),
requirements AS (
  SELECT st.sheet_id, st.target, coalesce(m.missing, []::VARCHAR[]) AS missing,
         coalesce(c.collisions, []::VARCHAR[]) AS collisions,
         CASE WHEN m.missing IS NOT NULL THEN 'missing_columns'
              WHEN c.collisions IS NOT NULL THEN 'label_collision' END AS error
  FROM sheet_targets st
  LEFT JOIN missing m ON st.sheet_id = m.sheet_id AND st.target = m.target
  LEFT JOIN collided c ON st.sheet_id = c.sheet_id AND st.target = c.target
),
applied AS (
  SELECT g.sheet_id, g.row_idx, l.labels,
         list_transform(range(1, len(l.labels) + 1), lambda i: g.cells[i]) AS vals
  FROM grid g JOIN labels l ON g.sheet_id = l.sheet_id WHERE g.row_idx > l.header_row_idx
),
kept AS (SELECT * FROM applied WHERE vals[1] IS NOT NULL AND trim(vals[1], {_WS}) <> '')
"""


def _position_pivot(spec) -> str:
    cols = list(dict.fromkeys(col for _, col in spec.labels))
    picks = ", ".join(
        f"min(CASE WHEN canonical = '{c}' THEN position END) AS p_{c}" for c in cols
    )
    return (
        f"SELECT m.sheet_id, {picks} FROM mapped m JOIN requirements q "
        f"ON m.sheet_id = q.sheet_id AND m.target = q.target "
        f"WHERE m.target = '{spec.sheet_target}' AND q.error IS NULL GROUP BY m.sheet_id"
    )


def _date(raw: str) -> str:
    head = f"substr({raw}, 1, 10)"
    return (
        f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END"
    )


def _target_rows(spec) -> str:
    cols = ["codigo", *spec.attributes]
    values = ", ".join(
        (_date(f"k.vals[p.p_{c} + 1]") if c in spec.dates else f"k.vals[p.p_{c} + 1]") + f" AS {c}"
        for c in cols
    )
    return (
        f"SELECT r.versao, r.tabela, k.sheet_id, k.row_idx, {values} "
        f"FROM kept k JOIN ({_position_pivot(spec)}) p ON k.sheet_id = p.sheet_id "
        f"JOIN routed r ON k.sheet_id = r.sheet_id"
    )


HEADER_LOCATE_SQL = f"WITH {_SHEET_CTES} SELECT sheet_id, header_row_idx, error FROM headers"

HEADER_APPLY_SQL = f"WITH {_SHEET_CTES} SELECT sheet_id, row_idx, labels, vals AS \"values\" FROM applied"

DROP_BLANK_KEYS_SQL = f"WITH {_SHEET_CTES} SELECT sheet_id, row_idx, vals[1] AS codigo FROM kept"

MAP_LABELS_SQL = f"WITH {_SHEET_CTES} SELECT sheet_id, target, position, label, canonical FROM mapped"

REQUIRE_COLUMNS_SQL = f"WITH {_SHEET_CTES} SELECT sheet_id, target, missing, collisions, error FROM requirements"

NORMALIZE_CORE_SQL = f"""WITH {_SHEET_CTES}, core AS ({_target_rows(CORE)})
SELECT sheet_id, row_idx, codigo, termo, descricao, inicio_vigencia, fim_vigencia, fim_implantacao FROM core
"""

NORMALIZE_MEDICAMENTO_SQL = f"""WITH {_SHEET_CTES}, med AS ({_target_rows(MEDICAMENTO)})
SELECT sheet_id, row_idx, codigo, apresentacao, laboratorio, registro_anvisa FROM med
"""

NORMALIZE_OPME_SQL = f"""WITH {_SHEET_CTES}, opme AS ({_target_rows(OPME)})
SELECT sheet_id, row_idx, codigo, modelo, fabricante, registro_anvisa, classe_risco, nome_tecnico FROM opme
"""

CONTENT_HASH_SQL = f"""WITH {_SHEET_CTES}, core AS ({_target_rows(CORE)})
SELECT sheet_id, row_idx, {_hash(CORE.hashed)} AS row_hash FROM core
"""

UNION_PARTS_SQL = f"""WITH {_SHEET_CTES}, core AS ({_target_rows(CORE)})
SELECT versao, tabela, sheet_id, row_idx, codigo, termo FROM core
"""


def _assembled(spec, versao: str) -> str:
    tabela = "tabela" if spec.tabela is None else f"'{spec.tabela}'"
    cols = ", ".join(["codigo", *spec.attributes])
    return (
        f"SELECT versao, {tabela} AS tabela, {cols}, {_hash(spec.hashed)} AS row_hash "
        f"FROM ({_target_rows(spec)}) WHERE versao = '{versao}'"
    )


ASSEMBLE_CORE_SQL = f"WITH {_SHEET_CTES} {_assembled(CORE, NEW_RELEASE)}"

ASSEMBLE_MEDICAMENTO_SQL = f"WITH {_SHEET_CTES} {_assembled(MEDICAMENTO, NEW_RELEASE)}"

ASSEMBLE_OPME_SQL = f"WITH {_SHEET_CTES} {_assembled(OPME, NEW_RELEASE)}"

CHECK_PRIMARY_KEY_SQL = f"""WITH {_SHEET_CTES},
staged AS (
  SELECT 'termo' AS target, * FROM ({_assembled(CORE, CHECKED_RELEASE)})
  UNION ALL BY NAME SELECT 'medicamento' AS target, * FROM ({_assembled(MEDICAMENTO, CHECKED_RELEASE)})
  UNION ALL BY NAME SELECT 'opme' AS target, * FROM ({_assembled(OPME, CHECKED_RELEASE)})
)
SELECT target, tabela, codigo, count(*) AS copies FROM staged
GROUP BY target, versao, tabela, codigo HAVING count(*) > 1
"""

UPSERT_COUNTS_SQL = f"""WITH {_SHEET_CTES},
counted AS (
  SELECT 'termo' AS target, s.tabela, s.row_hash AS sh, t.row_hash AS th, t.codigo AS tc
  FROM ({_assembled(CORE, LOADABLE_RELEASE)}) s LEFT JOIN stored_terms t
    ON s.versao = t.versao AND s.tabela = t.tabela AND s.codigo = t.codigo
  UNION ALL
  SELECT 'medicamento', s.tabela, s.row_hash, t.row_hash, t.codigo
  FROM ({_assembled(MEDICAMENTO, LOADABLE_RELEASE)}) s LEFT JOIN stored_medicamento t
    ON s.versao = t.versao AND s.tabela = t.tabela AND s.codigo = t.codigo
  UNION ALL
  SELECT 'opme', s.tabela, s.row_hash, t.row_hash, t.codigo
  FROM ({_assembled(OPME, LOADABLE_RELEASE)}) s LEFT JOIN stored_opme t
    ON s.versao = t.versao AND s.tabela = t.tabela AND s.codigo = t.codigo
)
SELECT target, tabela,
       count(*) FILTER (WHERE tc IS NULL) AS inserted,
       count(*) FILTER (WHERE tc IS NOT NULL AND sh IS DISTINCT FROM th) AS updated,
       count(*) FILTER (WHERE tc IS NOT NULL AND sh IS NOT DISTINCT FROM th) AS unchanged
FROM counted GROUP BY target, tabela
"""

LOAD_REPORT_SQL = f"""WITH u AS ({UPSERT_COUNTS_SQL}),
t(target, k) AS (VALUES ('termo', 1), ('medicamento', 2), ('opme', 3))
SELECT t.target, coalesce(sum(u.inserted), 0)::BIGINT AS inserted,
       coalesce(sum(u.updated), 0)::BIGINT AS updated, coalesce(sum(u.unchanged), 0)::BIGINT AS unchanged
FROM t LEFT JOIN u ON t.target = u.target GROUP BY t.target, t.k ORDER BY t.k
"""

RUN_RELEASE_SQL = LOAD_REPORT_SQL

RELOAD_RETAINED_KEYS_SQL = f"""WITH {_SHEET_CTES}
SELECT 'termo' AS target, t.tabela, t.codigo FROM stored_terms t
WHERE t.versao = '{LOADABLE_RELEASE}' AND NOT EXISTS (
  SELECT 1 FROM ({_assembled(CORE, LOADABLE_RELEASE)}) s WHERE s.tabela = t.tabela AND s.codigo = t.codigo)
UNION ALL
SELECT 'medicamento', t.tabela, t.codigo FROM stored_medicamento t
WHERE t.versao = '{LOADABLE_RELEASE}' AND NOT EXISTS (
  SELECT 1 FROM ({_assembled(MEDICAMENTO, LOADABLE_RELEASE)}) s WHERE s.tabela = t.tabela AND s.codigo = t.codigo)
UNION ALL
SELECT 'opme', t.tabela, t.codigo FROM stored_opme t
WHERE t.versao = '{LOADABLE_RELEASE}' AND NOT EXISTS (
  SELECT 1 FROM ({_assembled(OPME, LOADABLE_RELEASE)}) s WHERE s.tabela = t.tabela AND s.codigo = t.codigo)
"""

CASCADE_DELETE_SQL = """
WITH req AS (SELECT DISTINCT versao, tabela, codigo FROM term_deletions),
core AS (SELECT t.versao, t.tabela, t.codigo FROM stored_terms t
         JOIN req r ON t.versao = r.versao AND t.tabela = r.tabela AND t.codigo = r.codigo)
SELECT 'termo' AS target, versao, tabela, codigo FROM core
UNION ALL SELECT 'medicamento', m.versao, m.tabela, m.codigo FROM stored_medicamento m
  JOIN core c ON m.versao = c.versao AND m.tabela = c.tabela AND m.codigo = c.codigo
UNION ALL SELECT 'opme', o.versao, o.tabela, o.codigo FROM stored_opme o
  JOIN core c ON o.versao = c.versao AND o.tabela = c.tabela AND o.codigo = c.codigo
"""

LOOKUP_NEAR_MISSES_SQL = """
WITH keys AS (SELECT DISTINCT tabela, codigo FROM stored_terms),
req AS (SELECT * FROM code_lookups WHERE tabela IS NOT NULL AND codigo IS NOT NULL),
missed AS (SELECT DISTINCT r.tabela, r.codigo FROM req r
           WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.tabela = r.tabela AND k.codigo = r.codigo)),
loose AS (SELECT tabela, codigo,
                 regexp_replace(trim(tabela, {ws}), '^0+(.)', '\\1') AS lt,
                 regexp_replace(trim(codigo, {ws}), '^0+(.)', '\\1') AS lc FROM keys),
sugg AS (
  SELECT m.tabela, m.codigo,
         coalesce(list_sort(list({'tabela': l.tabela, 'codigo': l.codigo}) FILTER (WHERE l.codigo IS NOT NULL)), []) AS suggestions
  FROM missed m LEFT JOIN loose l
    ON regexp_replace(trim(m.tabela, {ws}), '^0+(.)', '\\1') = l.lt
   AND regexp_replace(trim(m.codigo, {ws}), '^0+(.)', '\\1') = l.lc
  GROUP BY m.tabela, m.codigo
)
SELECT r.lookup_id, r.tabela, r.codigo, s.suggestions,
       CASE WHEN len(s.suggestions) > 0 THEN 'variant' ELSE 'unknown' END AS status
FROM req r JOIN sugg s ON r.tabela = s.tabela AND r.codigo = s.codigo
""".replace("{ws}", _WS)

REQUESTED_CODES_TOP_SQL = """
WITH c AS (
  SELECT tabela, strftime(requested_at, '%Y-%m') AS month, codigo, count(*) AS requests
  FROM code_lookups WHERE tabela IS NOT NULL AND codigo IS NOT NULL
  GROUP BY tabela, month, codigo
),
r AS (SELECT *, row_number() OVER (PARTITION BY tabela, month ORDER BY requests DESC, codigo) AS rank FROM c)
SELECT tabela, month, codigo, requests, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""


def _staged(versao: str) -> str:
    """All three targets of a release, each row tagged with its target."""
    return (
        f"SELECT 'termo' AS target, * FROM ({_assembled(CORE, versao)}) "
        f"UNION ALL BY NAME SELECT 'medicamento' AS target, * FROM ({_assembled(MEDICAMENTO, versao)}) "
        f"UNION ALL BY NAME SELECT 'opme' AS target, * FROM ({_assembled(OPME, versao)})"
    )


def _not_null_rows(versao: str) -> str:
    parts = []
    for spec in (CORE, MEDICAMENTO, OPME):
        for c in spec.not_null:
            parts.append(
                f"SELECT '{spec.name}' AS target, tabela, codigo, '{c}' AS \"column\" "
                f"FROM staged WHERE target = '{spec.name}' AND {c} IS NULL"
            )
    return " UNION ALL ".join(parts)


def _foreign_key_rows(versao: str) -> str:
    return (
        "SELECT s.target, s.tabela, s.codigo FROM staged s WHERE s.target <> 'termo' AND NOT EXISTS ("
        "SELECT 1 FROM staged c WHERE c.target = 'termo' AND c.versao = s.versao AND c.tabela = s.tabela "
        "AND c.codigo = s.codigo) AND NOT EXISTS (SELECT 1 FROM stored_terms t WHERE t.versao = s.versao "
        "AND t.tabela = s.tabela AND t.codigo = s.codigo)"
    )


STAGING_CORE_SINK_SQL = ASSEMBLE_CORE_SQL

STAGING_EXTENSION_SINK_SQL = f"""WITH {_SHEET_CTES}
SELECT 'opme' AS extension, versao, tabela, codigo, row_hash FROM ({_assembled(OPME, NEW_RELEASE)})
"""

STAGING_SCAN_SQL = f"""WITH {_SHEET_CTES}, staged AS ({_staged(NEW_RELEASE)})
SELECT target, versao, tabela, codigo, row_hash FROM staged
"""

CHECK_NOT_NULL_SQL = f"""WITH {_SHEET_CTES}, staged AS ({_staged(CHECKED_RELEASE)})
{_not_null_rows(CHECKED_RELEASE)}
"""

CHECK_FOREIGN_KEY_SQL = f"""WITH {_SHEET_CTES}, staged AS ({_staged(LOADABLE_RELEASE)})
{_foreign_key_rows(LOADABLE_RELEASE)}
"""

VALIDATE_STAGED_RELEASE_SQL = f"""WITH {_SHEET_CTES}, staged AS ({_staged(CHECKED_RELEASE)})
SELECT target, tabela, codigo, 'not_null' AS violation, "column" FROM ({_not_null_rows(CHECKED_RELEASE)})
UNION ALL
SELECT target, tabela, codigo, 'primary_key', NULL FROM staged
GROUP BY target, versao, tabela, codigo HAVING count(*) > 1
UNION ALL
SELECT target, tabela, codigo, 'foreign_key', NULL FROM ({_foreign_key_rows(CHECKED_RELEASE)})
"""

UNTRIMMED_CODES_SQL = f"""WITH {_SHEET_CTES}, core AS ({_assembled(CORE, CHECKED_RELEASE)})
SELECT u.versao, u.tabela, u.codigo, trim(u.codigo, {_WS}) AS trimmed,
       EXISTS (SELECT 1 FROM core c WHERE c.versao = u.versao AND c.tabela = u.tabela
               AND c.codigo = trim(u.codigo, {_WS})) AS clash
FROM core u WHERE u.codigo <> trim(u.codigo, {_WS})
"""

EXTRACT_RELEASE_SQL = f"""WITH {_SHEET_CTES}, staged AS ({_staged(LOADABLE_RELEASE)}),
tables AS (SELECT DISTINCT versao, tabela FROM routed WHERE versao = '{LOADABLE_RELEASE}'),
fed AS (
  SELECT 'core' AS target, 'termo' AS store_target, versao, tabela FROM tables
  UNION ALL SELECT 'medicamento', 'medicamento', versao, tabela FROM tables WHERE tabela = '20'
  UNION ALL SELECT 'opme', 'opme', versao, tabela FROM tables WHERE tabela = '19'
)
SELECT f.target, f.versao, f.tabela,
       (SELECT count(*) FROM staged s WHERE s.target = f.store_target AND s.tabela = f.tabela) AS rows
FROM fed f
"""


def _merge_counts(versao: str) -> str:
    return f"""staged AS ({_staged(versao)}),
stored AS (
  SELECT 'termo' AS target, versao, tabela, codigo, row_hash FROM stored_terms
  UNION ALL SELECT 'medicamento', versao, tabela, codigo, row_hash FROM stored_medicamento
  UNION ALL SELECT 'opme', versao, tabela, codigo, row_hash FROM stored_opme
),
statuses AS (
  SELECT s.target, s.versao, s.tabela,
         CASE WHEN t.codigo IS NULL THEN 'inserted'
              WHEN s.row_hash IS DISTINCT FROM t.row_hash THEN 'updated' ELSE 'unchanged' END AS status
  FROM staged s LEFT JOIN stored t ON s.target = t.target AND s.versao = t.versao
   AND s.tabela = t.tabela AND s.codigo = t.codigo
),
report_targets(target, k) AS (VALUES ('termo', 1), ('medicamento', 2), ('opme', 3)),
report AS (
  SELECT '{versao}' AS versao, g.target, g.k,
         count(st.status) FILTER (WHERE st.status = 'inserted') AS inserted,
         count(st.status) FILTER (WHERE st.status = 'updated') AS updated,
         count(st.status) FILTER (WHERE st.status = 'unchanged') AS unchanged
  FROM report_targets g LEFT JOIN statuses st ON g.target = st.target
  GROUP BY g.target, g.k
)"""


LOAD_RELEASE_SQL = f"""WITH {_SHEET_CTES}, {_merge_counts(NEW_RELEASE)}
SELECT target, inserted, updated, unchanged FROM report ORDER BY k
"""

RELATIONAL_SINK_SQL = f"""WITH {_SHEET_CTES}, {_merge_counts(LOADABLE_RELEASE)}
SELECT target, inserted, updated, unchanged FROM report WHERE target = 'termo'
"""

# The landed releases that can be loaded.
BACKFILL_RELEASES = ("202510", "202601")

BACKFILL_RELEASES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (WITH {_SHEET_CTES}, {_merge_counts(v)} "
    f"SELECT versao, target, inserted, updated, unchanged FROM report)"
    for v in BACKFILL_RELEASES
)

HASH_UPSERT_SQL = f"""WITH {_SHEET_CTES}, src AS ({_assembled(CORE, LOADABLE_RELEASE)})
SELECT coalesce(s.versao, t.versao) AS versao, coalesce(s.tabela, t.tabela) AS tabela,
       coalesce(s.codigo, t.codigo) AS codigo,
       CASE WHEN t.codigo IS NULL OR s.row_hash IS DISTINCT FROM t.row_hash AND s.codigo IS NOT NULL
            THEN s.termo ELSE t.termo END AS termo,
       CASE WHEN t.codigo IS NULL OR s.row_hash IS DISTINCT FROM t.row_hash AND s.codigo IS NOT NULL
            THEN s.descricao ELSE t.descricao END AS descricao,
       CASE WHEN t.codigo IS NULL OR s.row_hash IS DISTINCT FROM t.row_hash AND s.codigo IS NOT NULL
            THEN s.inicio_vigencia ELSE t.inicio_vigencia END AS inicio_vigencia,
       CASE WHEN t.codigo IS NULL OR s.row_hash IS DISTINCT FROM t.row_hash AND s.codigo IS NOT NULL
            THEN s.fim_vigencia ELSE t.fim_vigencia END AS fim_vigencia,
       CASE WHEN t.codigo IS NULL OR s.row_hash IS DISTINCT FROM t.row_hash AND s.codigo IS NOT NULL
            THEN s.fim_implantacao ELSE t.fim_implantacao END AS fim_implantacao,
       CASE WHEN t.codigo IS NULL OR s.row_hash IS DISTINCT FROM t.row_hash AND s.codigo IS NOT NULL
            THEN s.row_hash ELSE t.row_hash END AS row_hash,
       CASE WHEN t.codigo IS NULL THEN 'inserted' WHEN s.codigo IS NULL THEN 'retained'
            WHEN s.row_hash IS DISTINCT FROM t.row_hash THEN 'updated' ELSE 'unchanged' END AS status
FROM src s FULL OUTER JOIN stored_terms t
  ON s.versao = t.versao AND s.tabela = t.tabela AND s.codigo = t.codigo
"""

CANONICAL_TEXT_SQL = f"""WITH {_SHEET_CTES}, core AS ({_target_rows(CORE)})
SELECT sheet_id, row_idx, concat_ws(chr(31), {", ".join(f"coalesce(trim(CAST({c} AS VARCHAR), {_WS}), '__NULL__')" for c in CORE.hashed)}) AS canonical
FROM core
"""

FILL_OPTIONAL_SQL = f"""WITH {_SHEET_CTES}, core AS ({_target_rows(CORE)})
SELECT sheet_id, row_idx, descricao FROM core
"""


def _raw_dates() -> str:
    cols = ", ".join(f"k.vals[p.p_{c} + 1] AS {c}" for c in ("codigo", *CORE.dates))
    return (
        f"SELECT r.versao, r.tabela, k.sheet_id, k.row_idx, {cols} "
        f"FROM kept k JOIN ({_position_pivot(CORE)}) p ON k.sheet_id = p.sheet_id "
        f"JOIN routed r ON k.sheet_id = r.sheet_id"
    )


_DATE_CELLS = " UNION ALL ".join(
    f"SELECT versao, tabela, codigo, sheet_id, row_idx, '{c}' AS \"column\", {c} AS raw, "
    f"{_date(c)} AS value FROM raw_dates"
    for c in CORE.dates
)

LENIENT_DATE_SQL = f"""WITH {_SHEET_CTES}, raw_dates AS ({_raw_dates()}), cells AS ({_DATE_CELLS})
SELECT sheet_id, row_idx, "column", raw, value FROM cells
"""

UNPARSED_DATE_CELLS_SQL = f"""WITH {_SHEET_CTES}, raw_dates AS ({_raw_dates()}), cells AS ({_DATE_CELLS})
SELECT versao, tabela, codigo, sheet_id, row_idx, "column", raw FROM cells
WHERE raw IS NOT NULL AND trim(raw, {_WS}) <> '' AND value IS NULL
"""

SHEET_LABEL_PROFILE_SQL = f"""WITH {_SHEET_CTES}
SELECT l.labels, count(*) AS sheets, list_sort(list(DISTINCT r.tabela)) AS tables,
       list_sort(list(DISTINCT r.versao)) AS releases
FROM labels l JOIN routed r ON l.sheet_id = r.sheet_id GROUP BY l.labels
"""

EXTRA_ATTRIBUTES_SQL = f"""WITH {_SHEET_CTES},
extras AS (
  SELECT sheet_id, list({{'position': position, 'label': label}} ORDER BY position) AS ex
  FROM mapped WHERE target = 'core' AND canonical IS NULL GROUP BY sheet_id
)
SELECT r.versao, r.tabela, k.sheet_id, k.row_idx, k.vals[p.p_codigo + 1] AS codigo,
       map_from_entries(list_filter(
         list_transform(coalesce(e.ex, []), lambda x: {{'key': x.label, 'value': k.vals[x.position + 1]}}),
         lambda y: y.value IS NOT NULL)) AS atributos
FROM kept k JOIN ({_position_pivot(CORE)}) p ON k.sheet_id = p.sheet_id
JOIN routed r ON k.sheet_id = r.sheet_id
LEFT JOIN extras e ON k.sheet_id = e.sheet_id
"""

LOOKUP_AS_PUBLISHED_SQL = """
WITH releases AS (SELECT DISTINCT versao FROM stored_terms),
asked AS (SELECT lookup_id, tabela, codigo, coalesce(as_of_date, CAST(requested_at AS DATE)) AS day FROM code_lookups),
dated AS (
  SELECT a.lookup_id, any_value(a.tabela) AS tabela, any_value(a.codigo) AS codigo, any_value(a.day) AS day,
         coalesce(max(r.versao) FILTER (r.versao <= strftime(a.day, '%Y%m')), min(r.versao)) AS in_force
  FROM asked a CROSS JOIN releases r GROUP BY a.lookup_id
),
first AS (SELECT tabela, codigo, min(versao) AS versao FROM stored_terms GROUP BY tabela, codigo)
SELECT d.lookup_id, d.day, d.in_force,
       CASE WHEN f.versao IS NULL THEN 'unknown'
            WHEN t.codigo IS NULL AND f.versao < d.in_force THEN 'withdrawn'
            WHEN t.codigo IS NULL THEN 'unpublished'
            WHEN t.inicio_vigencia <= d.day AND coalesce(t.fim_vigencia >= d.day, true) THEN 'valid'
            ELSE 'not_valid' END AS outcome,
       t.termo
FROM dated d LEFT JOIN first f USING (tabela, codigo)
LEFT JOIN stored_terms t ON t.tabela = d.tabela AND t.codigo = d.codigo AND t.versao = d.in_force
"""

LOOKUP_ANSWER_CHANGES_SQL = f"""WITH {_SHEET_CTES}, staged AS ({_assembled(CORE, NEW_RELEASE)}),
loaded AS (
  SELECT versao, tabela, codigo, termo, inicio_vigencia, fim_vigencia FROM stored_terms t
  WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.versao = t.versao AND s.tabela = t.tabela
                    AND s.codigo = t.codigo AND s.row_hash <> t.row_hash)
  UNION ALL
  SELECT versao, tabela, codigo, termo, inicio_vigencia, fim_vigencia FROM staged s
  WHERE NOT EXISTS (SELECT 1 FROM stored_terms t WHERE s.versao = t.versao AND s.tabela = t.tabela
                    AND s.codigo = t.codigo AND s.row_hash = t.row_hash)
),
asked AS (SELECT lookup_id, coalesce(as_of_date, CAST(requested_at AS DATE)) AS day, tabela, codigo FROM code_lookups),
old AS (SELECT tabela, codigo, max_by(t, versao) AS r FROM stored_terms t GROUP BY tabela, codigo),
new AS (SELECT tabela, codigo, max_by(t, versao) AS r FROM loaded t GROUP BY tabela, codigo),
answered AS (
  SELECT a.*, o.r.versao AS versao_before,
         CASE WHEN o.codigo IS NOT NULL THEN coalesce(o.r.inicio_vigencia <= a.day, false)
              AND coalesce(o.r.fim_vigencia >= a.day, true) END AS valid_before, o.r.termo AS termo_before,
         n.r.versao AS versao_after,
         CASE WHEN n.codigo IS NOT NULL THEN coalesce(n.r.inicio_vigencia <= a.day, false)
              AND coalesce(n.r.fim_vigencia >= a.day, true) END AS valid_after, n.r.termo AS termo_after
  FROM asked a LEFT JOIN old o USING (tabela, codigo) LEFT JOIN new n USING (tabela, codigo)
)
SELECT * FROM answered WHERE valid_before IS DISTINCT FROM valid_after
   OR trim(termo_before, {_WS}) IS DISTINCT FROM trim(termo_after, {_WS})
"""

CODE_VALIDITY_TIMELINE_SQL = f"""WITH {_SHEET_CTES},
editions AS (
  SELECT tabela, codigo, versao, 'stored' AS edition, inicio_vigencia, fim_vigencia FROM stored_terms
  {" ".join(f"UNION ALL SELECT tabela, codigo, versao, 'landed', inicio_vigencia, fim_vigencia FROM ({_assembled(CORE, v)})" for v in BACKFILL_RELEASES)}
),
dated AS (
  SELECT tabela, codigo, versao, edition,
         CASE WHEN inicio_vigencia <= coalesce(fim_vigencia, inicio_vigencia) THEN inicio_vigencia END AS valid_from,
         CASE WHEN inicio_vigencia <= fim_vigencia THEN fim_vigencia END AS valid_until
  FROM editions
)
SELECT d.*, CASE WHEN d.edition = 'landed' AND s.codigo IS NOT NULL
                 THEN d.valid_from IS DISTINCT FROM s.valid_from OR d.valid_until IS DISTINCT FROM s.valid_until
            END AS moved
FROM dated d LEFT JOIN (SELECT * FROM dated WHERE edition = 'stored') s USING (tabela, codigo, versao)
WHERE (d.tabela, d.codigo) IN (SELECT (tabela, codigo) FROM stored_terms)
"""
