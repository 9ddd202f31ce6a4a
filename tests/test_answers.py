"""Lookups judged by other states of the store, and validity by edition, on made-up rows."""

import datetime as dt

import pytest

from termvault.operators.answers import lookup_answer_changes, lookup_as_published
from termvault.operators.histories import code_validity_timeline
from termvault.spec import CORE
from tests.builders import rows_of

LOOKUPS = "lookup_id bigint, requested_at timestamp, tabela string, codigo string, as_of_date date"


def day(text):
    return dt.date.fromisoformat(text)


def terms(spark, *rows):
    """Core rows of (versao, codigo, termo, first day, last day, hash) in one table."""
    made = [(v, "41", c, name, None, first and day(first), last and day(last), None, h) for v, c, name, first, last, h in rows]
    return spark.createDataFrame(made, CORE.schema)


def lookups(spark, *rows):
    made = [(i, dt.datetime(2025, 8, 9, 12), "41", c, d and day(d)) for i, (c, d) in enumerate(rows, 1)]
    return spark.createDataFrame(made, LOOKUPS)


@pytest.fixture(scope="module")
def stored(spark):
    return terms(
        spark,
        ("202501", "a", "Gaze", "2020-01-01", None, "1"), ("202501", "b", "Fita", "2020-01-01", None, "2"),
        ("202507", "a", "Gaze ", "2020-01-01", "2025-08-01", "1"), ("202510", "c", "Luva", "2025-10-01", None, "3"),
    )


def test_lookups_are_judged_by_the_release_of_their_day(spark, stored):
    asked = lookups(
        spark, ("a", "2024-05-01"), ("a", "2025-07-01"), ("a", None), ("b", "2025-06-30"), ("b", None), ("c", None),
        ("c", "2025-10-31"), ("A", None), (None, None), ("a", "2026-01-01"),
    )
    assert [tuple(r)[2:] for r in lookup_as_published(asked, stored).orderBy("lookup_id").collect()] == [
        ("202501", "valid", "Gaze"), ("202507", "valid", "Gaze "), ("202507", "not_valid", "Gaze "),
        ("202501", "valid", "Fita"), ("202507", "withdrawn", None), ("202507", "unpublished", None),
        ("202510", "valid", "Luva"), ("202507", "unknown", None), ("202507", "unknown", None),
        ("202510", "withdrawn", None),
    ]
    assert rows_of(lookup_as_published(asked, stored.limit(0)), "outcome") == [("unknown",)] * 10


def test_only_changed_answers_are_listed_and_none_after_the_load(spark, stored):
    new = terms(
        spark,
        ("202601", "a", "Gaze", "2020-01-01", "2025-08-01", "1"),  # only white space and the release differ
        ("202601", "b", "Fita larga", "2020-01-01", None, "5"), ("202601", "c", "Luva", "2025-08-01", None, "6"),
        ("202601", "d", None, None, None, "7"),
    )
    asked = lookups(spark, ("a", None), ("b", None), ("c", None), ("c", "2025-11-01"), ("d", None), ("e", None), (None, None))
    changes = lookup_answer_changes(asked, stored, new, "202601").orderBy("lookup_id")
    assert [tuple(r)[3:] for r in changes.collect()] == [
        ("b", "202501", True, "Fita", "202601", True, "Fita larga"),
        ("c", "202510", False, "Luva", "202601", True, "Luva"),
        ("d", None, None, None, "202601", False, None),
    ]
    assert lookup_answer_changes(asked, stored.unionByName(new), new, "202601").count() == 0


def test_validity_by_edition_shows_what_a_republication_moved(spark):
    stored = terms(
        spark,
        ("1", "a", "x", "2020-01-01", None, "1"), ("1", "b", "x", "2020-01-02", "2020-01-01", "1"), ("2", "c", "x", None, "2020-01-01", "1"),
    )
    landed = terms(
        spark,
        ("1", "a", "x", "2020-01-01", "2021-01-01", "1"), ("1", "b", "x", None, None, "1"), ("1", "new", "x", None, None, "1"),
        ("3", "c", "x", "2020-01-01", "2020-01-01", "1"),
    )
    start, end = day("2020-01-01"), day("2021-01-01")
    assert rows_of(code_validity_timeline(stored, landed).drop("tabela")) == sorted(
        [
            ("a", "1", "stored", start, None, None), ("a", "1", "landed", start, end, True),
            ("b", "1", "stored", None, None, None), ("b", "1", "landed", None, None, False),
            ("c", "2", "stored", None, None, None), ("c", "3", "landed", start, start, None),
        ],
        key=repr,
    )
