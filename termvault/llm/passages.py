"""Passages that documents share, found by content-defined chunks.

A gear hash rolls over each text and cuts it wherever its leading bits are zero, so chunks depend
on nothing but the bytes in and just before them, and insertions don't shift those that follow.
Only around chunks whose digest several documents have are texts compared word by word, which
gives passages their exact edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.llm.key_filter import frequent_filter, passes
from termvault.llm.shingles import span_hashes
from termvault.session import materialize

GEAR = np.random.default_rng(50).integers(0, 1 << 16, 256).astype(np.uint16)
GEAR_BYTES = 16  # that the rolling hash depends on, one for each of its bits
CUT_BITS = 5  # leading zeros at a cut: chunks of 32 bytes on average
WINDOWS_AT_ONCE = 1 << 18  # that are packed together
CHARS_PER_PART = 1 << 22  # whose digests are compared at once
PLACES = {"text": "<i4", "doc_id": "<i8", "word": "<i4", "at": "<i4", "size": "<i4"}
WINDOW_COLUMNS = ["group", "part", "digests", "first", "several", "which", *PLACES]
WINDOW_SCHEMA = "group bigint, part bigint, " + ", ".join(f"{c} binary" for c in WINDOW_COLUMNS[2:])
PASSAGE_SCHEMA = (
    "doc_id bigint, start int, length bigint, n_words bigint, first_doc_id bigint, "
    "copied_bytes bigint, copies array<struct<at: int, size: int>>"
)


def cut_places(line: np.ndarray) -> np.ndarray:
    """Where a text is cut into chunks: after bytes at which the gear hash has leading zeros."""
    rolled = GEAR[line]
    size = 1
    while size < GEAR_BYTES:
        earlier = rolled[:-size] << np.uint16(size)
        rolled = rolled.copy()
        rolled[size:] += earlier
        size *= 2
    return np.flatnonzero(rolled >> np.uint16(16 - CUT_BITS) == 0) + 1


class ChunkedText:
    """A text's chunks, and its windows of so many words."""

    def __init__(self, text: str | None, words: int):
        line = np.frombuffer((text or "").encode(), np.uint8)
        edges = np.flatnonzero(np.diff(line > 32, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        count = max(0, len(starts) - words + 1)
        self.starts, self.ends = starts[:count], ends[len(ends) - count :]
        self.cuts = cut_places(line) if count else np.zeros(0, np.int64)
        self.hashes = span_hashes(line)
        self.digests = self.hashes(self.cuts[:-1], self.cuts[1:])

    def likely(self, shared: np.ndarray) -> np.ndarray:
        """Windows whose chunks are all shared, or that hold none.

        A chunk counts if all bytes lie in the window that it and its cuts depend on.
        """
        first = np.searchsorted(self.cuts, self.starts + GEAR_BYTES)
        last = np.searchsorted(self.cuts, self.ends, side="right") - 1
        others = np.concatenate([[0], np.cumsum(~shared)])
        begin, end = np.minimum(first, len(shared)), np.clip(last, 0, len(shared))
        return np.flatnonzero((last <= first) | (others[end] == others[begin]))


def transposed(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones and so on, which compress better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def restored(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def packed_windows(group: int, columns: dict[str, np.ndarray], parts: int) -> pd.DataFrame:
    """The windows of some texts in few rows.

    A row for each part of the digests' range has the digests in it, each once, with the smallest
    document that has it and whether others do. One more row, of part -1, has the windows' places.
    """
    digests, which = np.unique(columns["digest"], return_inverse=True)
    order = np.argsort(which, kind="stable")
    begins = np.searchsorted(which[order], np.arange(len(digests)))
    doc_id = columns["doc_id"][order]
    first, last = np.minimum.reduceat(doc_id, begins), np.maximum.reduceat(doc_id, begins)
    part = (digests >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    edges = [*np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1)), len(digests)]
    rows = [
        (group, int(part[a]), *map(transposed, (digests[a:b], first[a:b], first[a:b] < last[a:b])))
        for a, b in zip(edges[:-1], edges[1:], strict=True)
    ]
    places = (transposed(columns[k].astype(kind)) for k, kind in PLACES.items())
    found = pd.DataFrame(rows, columns=["group", "part", "digests", "first", "several"])
    own = {"group": [group], "part": [-1], "which": [transposed(which.astype("<i4"))]}
    return pd.concat([found, pd.DataFrame(own | {k: [v] for k, v in zip(PLACES, places, strict=True)})]).reindex(
        columns=WINDOW_COLUMNS
    )


def shared_digests(rows: pd.DataFrame) -> pd.DataFrame:
    """For each row of digests in a part, the first document of all and whether several have it."""
    found = [restored(d, "<u8") for d in rows["digests"]]
    digests, which = np.unique(np.concatenate(found), return_inverse=True)
    first = np.concatenate([restored(d, "<i8") for d in rows["first"]])
    several = np.concatenate([restored(d, "?") for d in rows["several"]])
    least, most = np.full(len(digests), first.max()), np.full(len(digests), first.min())
    np.minimum.at(least, which, first)
    np.maximum.at(most, which, first)
    held = least < most
    held[which[several]] = True
    edges = np.cumsum([len(f) for f in found])[:-1]
    return pd.DataFrame(
        {
            "group": rows["group"].to_numpy(),
            "part": rows["part"].to_numpy(),
            "first": [transposed(x) for x in np.split(least[which], edges)],
            "several": [transposed(x) for x in np.split(held[which], edges)],
        }
    )


def joined_passages(windows: dict[str, np.ndarray], least_words: int) -> pd.DataFrame:
    """The passages that overlapping shared windows form, text by text."""
    text, word, at, first, doc_id = (windows[k] for k in ("text", "word", "at", "first", "doc_id"))
    end = at + windows["size"]
    begins = (np.diff(text, prepend=-1) != 0) | (np.diff(word, prepend=0) >= least_words)
    passage = np.cumsum(begins) - 1
    begin = np.flatnonzero(begins)
    last = np.append(begin[1:], len(text)) - 1
    copied = np.flatnonzero(first < doc_id)
    # Of each copied window, only what the copied ones before it don't cover.
    own, start, stop = passage[copied], at[copied], end[copied]
    apart = (np.diff(own, prepend=-1) != 0) | (start > np.append(0, stop[:-1]))
    piece = np.flatnonzero(apart)
    sizes = stop[np.append(piece[1:], len(copied)) - 1] - start[piece] if len(piece) else piece
    copies: list[list[dict]] = [[] for _ in begin]
    for p, a, size in zip(own[piece].tolist(), start[piece].tolist(), sizes.tolist(), strict=True):
        copies[p].append({"at": a, "size": size})
    return pd.DataFrame(
        {
            "doc_id": doc_id[begin],
            "start": at[begin],
            "length": end[last] - at[begin],
            "n_words": word[last] - word[begin] + least_words,
            "first_doc_id": first[begin],
            "copied_bytes": [sum(c["size"] for c in own) for own in copies],
            "copies": copies,
        }
    )


def likely_windows(documents: DataFrame, words: int, parts: int) -> DataFrame:
    """The windows of every whole text that other documents probably have, too, packed."""
    named = documents.where("doc_id is not null").select("doc_id", "text")

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from (np.unique(ChunkedText(text, words).digests) for text in batch["text"])

    shared_chunks = frequent_filter(named, chunks, 2)

    def likely(text: str | None) -> tuple[np.ndarray, ...]:
        found = ChunkedText(text, words)
        word = found.likely(passes(shared_chunks.value, found.digests))
        starts, ends = found.starts[word], found.ends[word]
        return word, starts, ends - starts, found.hashes(starts, ends)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from (np.unique(likely(text)[3]) for text in batch["text"])

    shared_windows = frequent_filter(named, windows, 2)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = TaskContext.get().partitionId() << 32
        found: list[tuple[np.ndarray, ...]] = []
        size = 0

        def packed() -> pd.DataFrame:
            names = ["word", "at", "size", "digest", "text", "doc_id"]
            columns = map(np.concatenate, zip(*found, strict=True))
            return packed_windows(group, dict(zip(names, columns, strict=True)), parts)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                columns = likely(text)
                held = passes(shared_windows.value, columns[3])
                count = int(held.sum())
                if count:
                    own = np.full(count, len(found)), np.full(count, doc_id, np.int64)
                    found.append((*(c[held] for c in columns), *own))
                    size += count
                if size >= WINDOWS_AT_ONCE:
                    yield packed()
                    group, found, size = group + 1, [], 0
        if found:
            yield packed()

    return named.mapInPandas(find, WINDOW_SCHEMA)


def find_shared_passages(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """Find the passages of ``least_words`` words or more that stand in two or more documents.

    Every window of so many words that another document has byte for byte is shared, and
    overlapping shared windows form a passage. Only windows around chunks that several documents
    have are compared, and the few that hold no whole chunk, so none is missed.

    Returns per passage and document: doc_id, start and length in bytes of UTF-8, n_words,
    first_doc_id (the smallest document with its first window) and copied_bytes (bytes that a
    document with a smaller doc_id has, too; 0 in the first one), copies being their places as
    an array of (at, size). Null and empty texts have no passage, nor have rows without doc_id;
    repeated rows of a document don't count as others. An empty table gives no rows.
    """
    size = documents.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // CHARS_PER_PART)

    def passages(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        places, digests = rows.iloc[0], rows.iloc[1:]
        which = restored(places["which"], "<i4")
        held = np.concatenate([restored(d, "?") for d in digests["several"]])[which]
        windows = {k: restored(places[k], kind)[held].astype(np.int64) for k, kind in PLACES.items()}
        first = np.concatenate([restored(d, "<i8") for d in digests["first"]])[which]
        return joined_passages(windows | {"first": first[held]}, least_words)

    windows = materialize(likely_windows(documents, least_words, parts))
    digests = windows.where("part >= 0").select("group", "part", "digests", "first", "several")
    answers = digests.groupBy("part").applyInPandas(
        shared_digests, "group bigint, part bigint, first binary, several binary"
    )
    return (
        windows.where("part < 0")
        .select("group", "part", "which", *PLACES)
        .unionByName(answers, allowMissingColumns=True)
        .groupBy("group")
        .applyInPandas(passages, PASSAGE_SCHEMA)
        .dropDuplicates(["doc_id", "start", "length"])  # repeated rows of a document
    )


def remove_copied_passages(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """Take shared passages out of every document but the first that holds them.

    The white space after a passage goes with it. All columns stay; n_chars, if there, is counted anew for
    changed texts. Documents without copied passages keep their text as it is; one that holds
    nothing else keeps its row with an empty text. Repeated rows are changed alike.
    """
    spans = "_copies"
    while spans in map(str.lower, documents.columns):
        spans += "_"
    copies = (
        find_shared_passages(documents, least_words)
        .where("copied_bytes > 0")
        .groupBy("doc_id")
        .agg(F.array_sort(F.flatten(F.collect_list("copies"))).alias(spans))
    )

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [
                t if t is None or s is None else cut_out(t, [(x["at"], x["size"]) for x in s])
                for t, s in zip(texts, spans, strict=True)
            ]
        )

    # Called nondeterministic so that a filter on the new text doesn't cut it a second time.
    text = without.asNondeterministic()("text", spans)
    untouched = F.col(spans).isNull()
    new = documents.join(copies, "doc_id", "left").withColumn("text", F.when(untouched, F.col("text")).otherwise(text))
    if "n_chars" in documents.columns:
        counted = F.length("text").cast("long")
        new = new.withColumn("n_chars", F.when(untouched, F.col("n_chars")).otherwise(counted))
    return new.select(documents.columns)


def cut_out(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without some spans of its UTF-8 bytes, in order, and the white space after them."""
    raw = text.encode()
    kept, last = [], 0
    for at, size in spans:
        kept.append(raw[last:at])
        last = max(last, at + size)
        while last < len(raw) and raw[last] <= 32:
            last += 1
    left = b"".join([*kept, raw[last:]])
    return left.decode() if left.strip() else ""
