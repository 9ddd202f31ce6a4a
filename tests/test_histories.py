"""Documents, changes and successors of codes, on rows and results written by hand."""

import datetime as dt
import random
import re

import pytest

from termvault.operators import histories
from termvault.sources.tables import StoreTables
from termvault.spec import CORE, MEDICAMENTO, OPME
from tests.builders import rows_of

OLD, NEW = dt.date(2020, 1, 1), dt.date(2021, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    termo = [
        ("202501", "20", "5", "Xarope ", None, OLD, None, None, "a"),
        ("202504", "20", "5", "Xarope", "", NEW, None, None, "a"),
        ("202504", "20", "7", "Pomada", None, None, None, None, "b"),
        ("202507", "20", "7", "Pomada", None, None, None, None, "stale"),
        ("202501", "19", "5", "Placa", None, None, None, None, "c"),
        ("202507", "19", "5", "Placa nova", None, None, None, None, "c"),  # missing from 202504
    ]
    drugs = [
        ("202501", "20", "5", "10 ml", "Lab", None, "a"),
        ("202504", "20", "5", None, None, None, "a"),
        ("202504", "20", "99", "Gel", None, "1", "a"),  # has no term
        ("202507", "20", "99", "Gel", "", "1", "a"),
        ("202504", "20", "7", "30 g", None, None, "b"),
    ]
    return StoreTables(*(spark.createDataFrame(r, s.schema) for r, s in ((termo, CORE), (drugs, MEDICAMENTO), ([], OPME))))


def test_documents_hold_the_newest_row_and_its_own_attributes(tables):
    found = {(r["tabela"], r["codigo"]): r for r in histories.term_documents(tables).collect()}
    assert sorted(found) == [("19", "5"), ("20", "5"), ("20", "7")]
    syrup, cream, plate = found["20", "5"], found["20", "7"], found["19", "5"]
    assert (syrup["versao"], syrup["is_current"], syrup["termo"], syrup["descricao"]) == ("202504", False, "Xarope", "")
    assert syrup["medicamento"].asDict() == {"apresentacao": None, "laboratorio": None, "registro_anvisa": None}
    assert cream["is_current"] and cream["medicamento"] is None  # only an older release has some
    assert plate["versoes"] == ["202501", "202507"] and plate["opme"] is None


def test_changes_between_consecutive_releases_are_logged_by_column(tables):
    assert rows_of(histories.attribute_change_log(tables)) == sorted(
        [
            ("202501", "202504", "termo", "20", "5", "descricao", None, ""),
            ("202501", "202504", "termo", "20", "5", "inicio_vigencia", "2020-01-01", "2021-01-01"),
            ("202501", "202504", "medicamento", "20", "5", "apresentacao", "10 ml", None),
            ("202501", "202504", "medicamento", "20", "5", "laboratorio", "Lab", None),
            ("202504", "202507", "medicamento", "20", "99", "laboratorio", None, ""),
        ],
        key=repr,
    )


def test_successors_equal_comparing_all_names(spark):
    made = random.Random(3)
    words = ["Placa", "de", "titânio", "com", "furo", "10", "ml", "Água", "x", "reta", "longa"]

    def name():
        return made.choice([" ", " - ", "/"]).join(made.choices(words[: made.randint(2, 11)], k=made.randint(1, 6)))

    old = {(t, f"o{i}"): name() for i in range(60) for t in "ab"} | {("a", "o-"): "--", ("c", "only"): "Placa", ("a", "u"): "único"}
    new = {(t, f"n{i:02}"): name() for i in range(60) for t in "ab"}
    old["a", "moved"] = new["a", "n07"].upper() + "  !"
    rows = [("1", *k, n) for k, n in old.items()] + [("2", *k, n) for k, n in new.items()]
    terms = spark.createDataFrame([(v, t, c, n, None, None, None, None, "h") for v, t, c, n in rows], CORE.schema)
    found = {(r["tabela"], r["codigo"]): r for r in histories.discontinued_code_successors(terms).collect()}
    assert set(found) == set(old)

    def split(name):
        return set(re.findall(r"[^\W_]+", name.lower()))

    for key, n in old.items():
        own = split(n)
        likeness = [(-len(own & split(m)) / max(1, len(own | split(m))), k[1], m) for k, m in new.items() if k[0] == key[0]]
        best = min(likeness, default=(0, None, None))
        best = best if best[0] else (0, None, None)
        assert (-found[key]["similarity"], found[key]["successor"], found[key]["successor_termo"]) == best, n
    assert found["a", "moved"]["similarity"] == 1
