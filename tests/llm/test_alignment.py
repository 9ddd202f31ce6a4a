"""Alignment of two tokenizers against linking all their tokens one by one. Texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termvault.llm import alignment
from termvault.llm.bpe import byte_letters

SCHEMA = "doc_id bigint, text string, block bigint, planes string, n_docs int"
ODD = [None, "", " ", "\n", "x", "a  b\t\tc \n  d", "é日本 🙂", "<|endoftext|> <s> <0x0A>", "▁", "don't", "w" * 3000, "\x00"]


def one_by_one(texts):
    vocabulary, model = alignment.default_files()
    first, second = Tokenizer.from_file(vocabulary), SentencePieceProcessor(model_file=model)
    first.encode_special_tokens = True
    letters = byte_letters()
    groups = []
    for text in texts:
        groups.append([])
        if not text:
            continue
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [
            (i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
            for i in second.encode(text)
        ]
        whole = (" " + text).encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            continue
        while a:
            own_a, own_b, size = [a.pop(0)], [b.pop(0)], 0
            while (size := sum(len(x) for _, x in own_a) - sum(len(x) for _, x in own_b)) != 0:
                own_a, own_b = (own_a + [a.pop(0)], own_b) if size < 0 else (own_a, own_b + [b.pop(0)])
            groups[-1].append(([i for i, _ in own_a], [i for i, _ in own_b]))
    links = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    count = Counter(pair for own in links for pair in own)
    highest = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    rows = []
    for i, (own, linked) in enumerate(zip(groups, links, strict=True)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        rows.append(
            (
                i,
                sum(len(a) for a, _ in own),
                sum(len(b) for _, b in own),
                len(own),
                linked.total(),
                sum(n for pair, n in linked.items() if count[pair] == highest[pair[0]]),
                sum(n * count[pair] for pair, n in linked.items()),
                hashlib.sha256(written.encode()).hexdigest() if own else "",
            )
        )
    return rows


@pytest.mark.parametrize("block", [4096, 16])
def test_alignment_equals_linking_tokens_one_by_one(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 4000 if block == 16 else 1 << 24)
    made = random.Random(4)
    words = ["the", "ontology", "Été", "x1y22", "  ", "\n", "antidisestablishment", "日本語", "e", "!?"]
    texts = ODD + [" ".join(made.choices(words, k=made.randint(1, 80))) for _ in range(300)] + ["the same"] * 50
    rows = [(i, t, 1, "clashing", 2) for i, t in enumerate(texts)]
    found = alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA), *alignment.default_files())
    assert sorted(map(tuple, found.collect())) == one_by_one(texts)


def test_rows_without_id_keep_other_ids_exact(spark):
    rows = [((1 << 62) + 1, "one two", 1, "", 1), (None, "one two", 1, "", 1), ((1 << 62) + 1, "one two", 1, "", 1)]
    found = alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA), *alignment.default_files()).collect()
    assert [r["doc_id"] for r in found].count((1 << 62) + 1) == 2
    assert {r["count_sum"] for r in found} == {3 * found[0]["n_links"]}
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *alignment.default_files()).count() == 0


def test_bitmaps_come_back_whole():
    for places in ([0], [5, 4095], list(range(4096)), list(range(0, 4096, 16)), list(range(0, 4096, 17))):
        assert alignment.places_in(alignment.compress(np.array(places))).tolist() == places
