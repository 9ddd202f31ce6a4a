"""Which windows of a text are compared, and in how many rows. All texts are made up for the tests."""

import random

import numpy as np

from termvault.llm.passages import GEAR_BYTES, ChunkedText, likely_windows


def made_text(seed, size):
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefgh", k=6)) for _ in range(size))


def test_windows_with_an_unshared_chunk_are_left_out():
    text = ChunkedText(made_text(1, 300), 50)
    shared = np.ones(len(text.digests), bool)
    assert len(text.likely(shared)) == 251
    chunk = len(shared) // 2
    shared[chunk] = False
    found = text.likely(shared)
    holds = (text.starts + GEAR_BYTES <= text.cuts[chunk]) & (text.ends >= text.cuts[chunk + 1])
    assert holds.any() and set(found) == set(np.flatnonzero(~holds))


def test_windows_of_copies_take_few_rows(spark):
    rows = [(i, made_text(2, 2000)) for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    assert likely_windows(documents, 50, 4).count() == 5
