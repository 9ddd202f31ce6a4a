"""How the tokens of two tokenizers line up in a corpus.

Where tokens of both end at the same byte, a text can be cut, and the tokens between two cuts are
linked with each other. For each pair of token ids, blocks of documents keep bitmaps: which of
their documents link the pair, and, in further planes, how often. Summed over all blocks, the bits
tell in how many documents a pair is linked; these counts then go back to the blocks, whose bitmaps
say which documents they belong to. So neither a document's links nor a common pair's documents are
ever listed row by row.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from termvault.llm.byte_pairs import fast_encoder
from termvault.session import Scratch, materialize

BLOCK_DOCUMENTS = 4096
BLOCK_CHARS = 1 << 24  # a block ends earlier once its texts have so many characters
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "block bigint, place int, a int, b int, n_docs int, planes array<binary>"
)


@dataclass
class Alignment:
    """The tokens of a text in two tokenizers, and for each the number of its group."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray

    @property
    def n_groups(self) -> int:
        return int(self.group_a[-1]) + 1 if len(self.a) else 0

    def links(self) -> np.ndarray:
        """All pairs of tokens that share a group, as a * 2**32 + b."""
        in_b = np.bincount(self.group_b, minlength=self.n_groups)
        first_b = np.cumsum(in_b) - in_b
        each = in_b[self.group_a]
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        b = self.b[np.repeat(first_b[self.group_a], each) + nth]
        return np.repeat(self.a.astype(np.int64) << 32, each) | b


class Aligner:
    """Aligns a byte-level BPE vocabulary with a sentencepiece model that falls back to bytes."""

    def __init__(self, vocabulary: str, model: str):
        self.bpe = fast_encoder(vocabulary)
        self.pieces = SentencePieceProcessor(model_file=model)
        self.bytes_b = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        size = max(max(self.bpe.tokens) + 1, len(self.bytes_b))
        self.size = size
        self.length_a = np.zeros(size, np.int64)
        for i, token in self.bpe.tokens.items():
            self.length_a[i] = len(token)
        self.length_b = np.array([len(x) for x in self.bytes_b])
        # Ids as text, followed by each mark that can come after one.
        self.written = [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(size)]

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> Alignment:
        """Tokens and groups of a text; none if the tokens don't spell out a space and the text."""
        none = np.zeros(0, np.int64)
        b = self.pieces.encode(text) if text else []
        if not b or b"".join(map(self.bytes_b.__getitem__, b)) != b" " + text.encode():
            return Alignment(none, none, none, none)
        a = self.bpe.encode_plain(" " + text)
        b = np.array(b)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        return Alignment(a, b, np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b))

    def write_groups(self, found: Alignment) -> bytes:
        """The groups as text: ids joined by commas, a bar between both sides, then a semicolon."""
        marked = []
        for ids, group, mark in ((found.a, found.group_a, 1), (found.b, found.group_b, 2)):
            last = np.diff(group, append=-1) != 0
            marked.append(ids + self.size * np.where(last, mark, 0))
        order = np.argsort(np.concatenate([2 * found.group_a, 2 * found.group_b + 1]), kind="stable")
        return b"".join(map(self.written.__getitem__, np.concatenate(marked)[order].tolist()))[:-1]


@functools.cache
def aligner(vocabulary: str, model: str) -> Aligner:
    """The aligner of two files, made once in each Python process."""
    return Aligner(vocabulary, model)


def compress(places: np.ndarray) -> bytes:
    """A bitmap of documents: its places as 16-bit numbers, or all bits where that is shorter."""
    if len(places) * 2 < BLOCK_DOCUMENTS // 8:
        return places.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCUMENTS, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def places_in(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < BLOCK_DOCUMENTS // 8:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def postings(links: list[np.ndarray]) -> dict[str, list]:
    """The documents of a block by linked pair, in one bitmap for each binary digit of the count."""
    single = [np.unique(x, return_counts=True) for x in links]
    pairs = np.concatenate([x for x, _ in single])
    counts = np.concatenate([n for _, n in single])
    places = np.repeat(np.arange(len(links)), [len(x) for x, _ in single])
    order = np.argsort(pairs, kind="stable")
    pairs, counts, places = pairs[order], counts[order], places[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    ends = np.append(starts[1:], len(pairs))
    digits = range(int(counts.max()).bit_length()) if len(counts) else ()
    most = np.maximum.reduceat(counts, starts) if len(starts) else counts
    planes = []
    for start, end, highest in zip(starts.tolist(), ends.tolist(), most.tolist(), strict=True):
        own, number = places[start:end], counts[start:end]
        if highest == 1:
            planes.append([compress(own)])
        else:
            planes.append([compress(own[number >> k & 1 == 1]) for k in digits[: highest.bit_length()]])
    found = pairs[starts]
    return {"a": found >> 32, "b": found & 0xFFFFFFFF, "n_docs": ends - starts, "planes": planes}


def read_block(find: Aligner, texts: list[str | None]) -> tuple[dict[str, list], dict[str, list]]:
    """Counts and digest of each text of a block, and the block's postings."""
    rows: dict[str, list] = {name: [] for name in [*COUNTS, "groups_sha256"]}
    links = []
    for text in texts:
        found = find.align(text)
        links.append(found.links())
        counts = (len(found.a), len(found.b), found.n_groups, len(links[-1]))
        digest = hashlib.sha256(find.write_groups(found)).hexdigest() if len(found.a) else ""
        for name, value in zip(rows, (*counts, digest), strict=True):
            rows[name].append(value)
    return rows, postings(links)


def block_ends(texts: list[str | None]) -> list[int]:
    """Where blocks end in a batch, by number of documents and of characters."""
    ends, size, start = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if i + 1 - start == BLOCK_DOCUMENTS or size >= BLOCK_CHARS or i + 1 == len(texts):
            ends.append(i + 1)
            size, start = 0, i + 1
    return ends


def score_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the pairs' counts over the links of each document of a block."""
    total, best = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    for planes, count, is_best in zip(rows["planes"], rows["count"], rows["is_best"], strict=True):
        for digit, bitmap in enumerate(planes):
            places = places_in(bitmap)
            total[places] += count << digit
            if is_best:
                best[places] += 1 << digit
    place = np.flatnonzero(total)
    return pd.DataFrame(
        {"block": rows["block"].iloc[0], "place": place, "n_best": best[place], "count_sum": total[place]}
    )


def align_tokenizers(documents: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (A) and a sentencepiece model (B).

    Both paths must be readable on every executor. Every whole text is encoded by both with a space
    before it and no special tokens. Tokens of A and B are linked where they lie between the same
    two places at which tokens of both end.

    Returns per row: doc_id; n_a, n_b, n_groups and n_links (tokens, groups and links); n_best (links
    whose pair occurs in as many documents as any pair with the same A id); count_sum (the number of
    documents of each link's pair, added up); groups_sha256 (of the ids by group, as in
    ``a1,a2|b1;a3|b2``). A null or empty text, and one that B's tokens don't spell exactly, has no
    tokens: zeros and an empty digest. Repeated rows count once each; an empty table gives no rows;
    other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = aligner(vocabulary, model)
        schema = pa.schema(
            [("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups_sha256", pa.string())]
            + [("block", pa.int64()), ("place", pa.int32()), ("a", pa.int32()), ("b", pa.int32())]
            + [("n_docs", pa.int32()), ("planes", pa.list_(pa.binary()))]
        )

        def batch_of(size: int, **columns) -> pa.RecordBatch:
            made = [
                columns[f.name].cast(f.type) if isinstance(columns.get(f.name), pa.Array)
                else pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                for f in schema
            ]
            return pa.RecordBatch.from_arrays(made, schema=schema)

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            start = 0
            for end in block_ends(batch.column("text").to_pylist()):
                own = batch.slice(start, end - start)
                rows, pairs = read_block(find, own.column("text").to_pylist())
                place = np.arange(end - start)
                yield batch_of(len(place), doc_id=own.column("doc_id"), block=np.full(len(place), block), place=place, **rows)
                yield batch_of(len(pairs["a"]), block=np.full(len(pairs["a"]), block), **pairs)
                block += 1
                start = end

    with Scratch(documents.sparkSession, "alignment") as scratch:
        found = scratch.table(documents.select("doc_id", "text").mapInArrow(read, BLOCK_SCHEMA))
        pairs = found.where("a is not null")
        counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
        highest = F.max("count").over(Window.partitionBy("a"))
        scores = (
            pairs.join(counts.withColumn("is_best", F.col("count") == highest), ["a", "b"])
            .select("block", "planes", "count", "is_best")
            .groupBy("block")
            .applyInPandas(score_block, "block bigint, place int, n_best bigint, count_sum bigint")
        )
        return materialize(
            found.where("a is null")
            .join(scores, ["block", "place"], "left")
            .select(
                "doc_id",
                *COUNTS,
                F.coalesce("n_best", F.lit(0)).alias("n_best"),
                F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
                "groups_sha256",
            )
        )


def default_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
