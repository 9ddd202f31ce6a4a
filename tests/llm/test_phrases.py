"""Phrase mining against counting all phrases one by one. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pandas as pd
import pytest

from termvault.llm import phrases
from termvault.llm.phrases import mine_collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, total string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "clashing", "name") for i, (t, lang) in enumerate(rows)], SCHEMA)


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def counted_one_by_one(rows, least, best):
    counts, everything = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            everything[lang or "und"] += len(words)
            own.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = (
                len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in candidates.items()
            )
            if not any(inside):
                n = everything[lang]
                score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


@pytest.mark.parametrize("leaves_per_group", [3, 200_000])
def test_collocations_equal_counting_one_by_one(spark, monkeypatch, leaves_per_group):
    monkeypatch.setattr(phrases.count_phrases, "__defaults__", (leaves_per_group,))
    made = random.Random(7)
    words = ["the", "The", "of", "é日", "New", "york", "a b", "x" * 300, "it's"]
    rows = [(None, "en"), ("", None), (" \n.,", "en"), ("once", "only"), ("the of " * 3000, "en")]
    for i in range(300):
        gaps = made.choices([" ", "  ", "\t", ", ", "\n", "."], [20, 2, 2, 1, 1, 1], k=60)
        text = "".join(made.choice(words[: 4 + i % 6]) + gap for gap in gaps)
        rows.append((text, made.choice(["en", "fr", None, "und"])))
    rows += [("Same row again. Same row again", "fr")] * 40
    found = [tuple(r) for r in mine_collocations(table(spark, rows), least=20, best=50).collect()]
    assert sorted(found) == sorted(counted_one_by_one(rows, 20, 50))


def test_long_texts_are_cut_between_pieces(monkeypatch):
    text = "one two three. four five\n" * 100
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 64)
    cut = [block for _, block in phrases.blocks([("en", text), ("de", "x"), ("en", text)])]
    assert len(cut) > 20
    pieces = Counter(p for block in cut for p in block.split(b"\n"))
    assert pieces[b"one two three"] == pieces[b" four five"] == 200 and pieces[b"x"] == 1
    assert set(pieces) == {b"one two three", b" four five", b"x", b""}


def test_equal_leaves_of_several_tasks_are_added_up():
    counts = {"en": Counter({b"new york": 2, b"new  york": 1, b"": 9}), "de": Counter({b"": 4})}
    rows = phrases.packed_leaves(counts, 1)
    assert len(rows) == 2
    added = phrases.added_leaves(pd.concat([rows, rows]))
    assert sorted(added.itertuples(index=False, name=None)) == [("de", "", 8), ("en", "", 18), ("en", "new york", 6)]


def test_no_texts_give_no_phrases(spark):
    assert mine_collocations(table(spark, [])).count() == 0
    assert mine_collocations(table(spark, [(None, None), ("", "en")])).count() == 0
