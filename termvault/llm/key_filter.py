"""Filters of bounded size for hashes that occur often enough in a corpus of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_AT_ONCE = 1 << 21  # hashes counted at once
FILTER_BITS = 26  # a filter has 2**26 bits, 8 MB, at any size of input
KEY_PARTS = 256  # tasks at least that add up the counts of keys
CHARS_PER_PART = 1 << 24

KeyReader = Callable[[Iterator[pd.DataFrame]], Iterator[np.ndarray]]


def count_keys(
    read: KeyReader, parts: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that counts the keys it reads: rows of a part's number, its keys and their counts.

    Keys are packed by part, each in 32 bits, so that few rows carry many of them.
    """

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        part = (keys >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        part, keys, counts = part[order], keys[order].astype("<u4"), counts[order].astype("<u4")
        starts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
        cuts = list(zip(starts, np.append(starts[1:], len(part)), strict=True)) if len(part) else []
        return pd.DataFrame(
            {
                "part": part[starts].astype(np.int64),
                "keys": [keys[a:b].tobytes() for a, b in cuts],
                "counts": [counts[a:b].tobytes() for a, b in cuts],
            }
        )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        size = 0
        for keys in read(batches):
            held.append(keys)
            size += len(keys)
            if size >= KEYS_AT_ONCE:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    return count


def frequent_filter(
    texts: DataFrame, read: KeyReader, least: int
) -> Broadcast[np.ndarray]:
    """Bits set for all keys that occur ``least`` times; some others share them.

    It sorts out most rare keys early and never a frequent one. ``texts`` has a column text.
    """

    def frequent(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), "<u4")
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        counts = np.frombuffer(b"".join(rows["counts"]), "<u4")[order].astype(np.int64)
        found = keys[starts][np.add.reduceat(counts, starts) >= least] if len(keys) else keys
        return pd.DataFrame({"slot": np.unique(found >> (32 - FILTER_BITS)).astype(np.int64) + 1})

    size = texts.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    parts = max(KEY_PARTS, size // CHARS_PER_PART)
    counted = texts.mapInPandas(count_keys(read, parts), "part bigint, keys binary, counts binary")
    rows = (
        counted.groupBy("part")
        .applyInPandas(frequent, "slot bigint")
        .groupBy(F.bitmap_bucket_number("slot").alias("number"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        .collect()
    )
    bits = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for number, own in rows:
        bits[number - 1] = np.frombuffer(own, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.astype("<u4") >> np.uint32(32 - FILTER_BITS)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
