"""Queries over the serving store, on a few rows with results written by hand."""

import datetime as dt

import pytest

from termvault.functions.hashing import content_hash
from termvault.operators import constraints as con
from termvault.operators import terms as tq
from termvault.operators.assemble import StagedRelease
from termvault.spec import CORE, MEDICAMENTO, OPME
from tests.builders import rows_of

DAY = dt.date(2025, 3, 1)
EARLY = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def terms(spark):
    rows = [
        # release, table, code, name, end of validity, hash
        ("202501", "22", "001", "Consulta", None, "a"),
        ("202504", "22", "001", "Consulta", None, "a"),
        ("202507", "22", "001", "Consulta nova", None, "b"),
        ("202501", "22", "002", "Curativo", DAY, "c"),
        ("202507", "22", "002", "Curativo", DAY, "c"),  # missing from 202504
        ("202501", "18", "900", "Leito", None, "d"),
    ]
    return spark.createDataFrame(
        [(v, t, c, name, None, EARLY, end, None, h) for v, t, c, name, end, h in rows], CORE.schema
    )


@pytest.fixture(scope="module")
def lookups(spark):
    at = dt.datetime(2026, 1, 5)
    rows = [(1, at, "22", "001", DAY), (2, at, "22", "1", None), (3, at, None, "001", DAY),
            (4, at, "22", "002", DAY + dt.timedelta(1)), (5, at, "22", "xyz", DAY)]
    return spark.createDataFrame(
        rows, "lookup_id bigint, requested_at timestamp_ntz, tabela string, codigo string, as_of_date date"
    )


def test_active_terms_have_no_end(terms):
    assert rows_of(tq.active_terms(terms), "versao", "codigo") == [
        ("202501", "001"), ("202504", "001"), ("202507", "001")]
    assert rows_of(tq.active_terms(terms, "202507"), "termo") == [("Consulta nova",)]


def test_counts_per_table_and_release(terms):
    assert [tuple(r) for r in tq.terms_per_table(terms).collect()] == [("22", 5), ("18", 1)]
    assert rows_of(tq.terms_per_release_table(terms))[:2] == [("202501", "18", 1), ("202501", "22", 2)]
    shares = {(r[0], r[1]): tuple(r)[2:] for r in tq.end_date_share(terms).collect()}
    assert shares["202501", "22"] == (2, 1, 0.5) and shares["202501", "18"] == (1, 0, 0.0)


def test_validity_includes_the_last_day(terms):
    on = rows_of(tq.current_valid_terms(terms, DAY), "codigo")
    after = rows_of(tq.current_valid_terms(terms, DAY + dt.timedelta(1)), "codigo")
    assert on == [("001",), ("002",)] and after == [("001",)]
    assert tq.terms_valid_on_date(terms, EARLY - dt.timedelta(1)).count() == 0


def test_latest_release_and_discontinued_codes(terms):
    assert rows_of(tq.latest_release_terms(terms), "codigo") == [("001",), ("002",)]
    assert rows_of(tq.discontinued_codes(terms), "tabela", "codigo") == [("18", "900")]
    assert tq.discontinued_codes(terms.where("versao = '202501'")).count() == 0


def test_release_diff(terms):
    found = {(r["tabela"], r["codigo"]): r for r in tq.release_diff(terms, "202504", "202507").collect()}
    assert set(found) == {("22", "001"), ("22", "002")}
    assert "changed" in tuple(found["22", "001"]) and "added" in tuple(found["22", "002"])


def test_change_summary_counts_each_pair_of_releases(terms):
    assert rows_of(tq.release_change_summary(terms)) == [
        # from, to, table, added, removed, changed, unchanged
        ("202501", "202504", "18", 0, 1, 0, 0),
        ("202501", "202504", "22", 0, 1, 0, 1),
        ("202504", "202507", "22", 1, 0, 1, 0),
    ]
    assert tq.release_change_summary(terms.where("versao = '202501'")).count() == 0


def test_extensions_join_their_own_release_and_table(spark, terms):
    def joined(spec, join, **values):
        keys = [("202501", "22", "001"), ("202501", "18", "001"), ("202510", "22", "001")]
        rows = [dict(zip(("versao", "tabela", "codigo"), k)) | values | {"row_hash": "h"} for k in keys]
        return [r.asDict() for r in join(terms, spark.createDataFrame(rows, spec.schema)).collect()]

    (drug,) = joined(MEDICAMENTO, tq.core_join_medicamento, laboratorio="Lab Um")
    assert drug == {"versao": "202501", "codigo": "001", "termo": "Consulta", "apresentacao": None,
                    "laboratorio": "Lab Um"}
    (device,) = joined(OPME, tq.core_join_opme, modelo="M-1")
    assert (device["termo"], device["modelo"], device["fabricante"]) == ("Consulta", "M-1", None)


def test_audits_of_a_store(spark):
    store = _staged(spark, [("1", "A"), ("2", None), ("3", "C"), ("3", "C")], ["1", "9"])
    assert rows_of(con.store_integrity_audit(store), "target", "codigo", "violation") == [
        ("opme", "9", "foreign_key"), ("termo", "2", "not_null"), ("termo", "3", "primary_key")]
    right = store.termo.withColumn("row_hash", content_hash(CORE.hashed))
    mixed = StagedRelease(
        right.where("codigo = '1'").unionByName(store.termo.where("codigo = '2'")),
        store.medicamento, store.opme.limit(0),
    )
    assert rows_of(tq.stored_hash_mismatch(mixed), "target", "codigo", "row_hash") == [("termo", "2", "h")]


def test_history_breaks_at_a_missing_release(terms):
    history = tq.term_version_history(terms)
    runs = counts_by(history, "codigo")
    assert runs == {"001": 2, "002": 2, "900": 1}


def counts_by(df, column):
    return {r[column]: r["count"] for r in df.groupBy(column).count().collect()}


def test_lookups_match_exactly(terms, lookups):
    assert counts_by(tq.term_lookup(lookups, terms), "lookup_id") == {1: 3, 4: 2}
    near = {r["lookup_id"]: r["status"] for r in tq.lookup_near_misses(lookups, terms).collect()}
    assert near == {2: "variant", 5: "unknown"}
    assert tq.lookup_validity_audit(lookups, terms).count() == 5


def test_requested_codes_rank_by_count(lookups):
    top = tq.requested_codes_top(lookups.unionByName(lookups.where("lookup_id = 4")), k=1)
    assert [tuple(r) for r in top.collect()] == [("22", "2026-01", "002", 2, 1)]


def _staged(spark, core, opme=()):
    core = [("202501", "19", c, name, None, None, None, None, "h") for c, name in core]
    opme = [("202501", "19", c, None, None, None, None, None, "h") for c in opme]
    return StagedRelease(
        spark.createDataFrame(core, CORE.schema),
        spark.createDataFrame([], MEDICAMENTO.schema),
        spark.createDataFrame(opme, OPME.schema),
    )


@pytest.fixture(scope="module")
def lenient(spark):
    """Staged rows may lack required values, so schemas must not forbid them."""
    assert all(f.nullable for f in CORE.schema.fields)


def test_each_constraint_alone(spark, terms, lenient):
    stored = terms.limit(0)
    check = lambda staged: rows_of(con.validate_staged(staged, stored, ["202501"]), "target", "codigo", "violation")
    assert check(_staged(spark, [("1", "A")], ["1"])) == []
    assert check(_staged(spark, [("1", None)])) == [("termo", "1", "not_null")]
    assert check(_staged(spark, [("1", "A"), ("1", "A")])) == [("termo", "1", "primary_key")]
    assert check(_staged(spark, [("1", "A")], ["1", "2"])) == [("opme", "2", "foreign_key")]


def test_repeated_extension_rows_and_keys_with_nulls(spark):
    staged = _staged(spark, [("1", "A"), (None, "B")], ["1", "1", "2", "2", "3", None])
    stored = spark.createDataFrame([("202501", "19", "3", "C", None, None, None, None, "h")], CORE.schema)
    found = con.validate_staged(staged, stored, ["202501"])
    assert sorted((r["target"], r["codigo"] or "", r["violation"]) for r in found.collect()) == [
        ("opme", "", "foreign_key"),
        ("opme", "", "not_null"),
        ("opme", "1", "primary_key"),
        ("opme", "2", "foreign_key"),
        ("opme", "2", "foreign_key"),
        ("opme", "2", "primary_key"),
        ("termo", "", "not_null"),
    ]


def test_validation_shuffles_keys_once_and_computes_no_hashes(spark):
    core = spark.range(9).selectExpr(
        "'202501' versao", "'19' tabela", "string(id) codigo", "string(id) termo", "'x' descricao"
    ).withColumn("row_hash", content_hash(["termo", "descricao"]))
    staged = StagedRelease(core, *(spark.createDataFrame([], s.schema) for s in (MEDICAMENTO, OPME)))
    stored = spark.range(9).selectExpr("'202501' versao", "'19' tabela", "string(id) codigo")
    found = con.validate_staged(staged, stored, ["202501"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "sha2" not in plan
    assert found.count() == 0
