"""Phrases of two to five words that stand together more often than their parts suggest.

Phrases are counted as in suffix trees that are built part by part. First passes find out which
words and phrases of each size are frequent. The next one takes the longest frequent phrase that
every word begins; these are the leaves of a suffix tree that is at most five words deep. Equal
leaves of all tasks are added up. Leaves with the same first two words belong to one subtree, and
subtrees are built in groups that fit into memory, each on its own. A phrase's count is the total of
the leaves below it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termvault.llm.key_filter import KeyReader, frequent_filter, passes
from termvault.llm.shingles import LOWER, mix, span_hashes
from termvault.session import Scratch, materialize

LONGEST = 5  # words of a phrase
ENDS_OF_PIECES = b".,;:!?\n\x0b\x0c\r"  # no phrase reaches over these
CLEAN = LOWER.translate(bytes.maketrans(b"\t" + ENDS_OF_PIECES, b" " + b"\n" * len(ENDS_OF_PIECES)))
BLOCK_BYTES = 1 << 20  # text read at once
LEAVES_AT_ONCE = 1 << 18  # different leaves counted at once
UNKNOWN = "und"
SPACES = re.compile(b"  +")


def blocks(texts: Iterable[tuple[str, str]]) -> Iterator[tuple[str, bytes]]:
    """Cleaned texts by language, joined or cut between pieces to blocks of bounded size."""
    held = defaultdict(list)
    size = 0
    for lang, text in texts:
        data = text.encode().translate(CLEAN)
        start = 0
        while (cut := data.find(b"\n", start + BLOCK_BYTES)) >= 0:
            yield lang, data[start:cut]
            start = cut + 1
        held[lang].append(data[start:])
        size += len(data) - start
        if size >= BLOCK_BYTES:
            yield from ((k, b"\n".join(v)) for k, v in held.items())
            held.clear()
            size = 0
    yield from ((k, b"\n".join(v)) for k, v in held.items())


@dataclass
class Words:
    """The words of a block: their places, and hashes of the phrases that each begins."""

    starts: np.ndarray
    ends: np.ndarray
    joined: np.ndarray  # whether the next word stands in the same piece
    hashes: list[np.ndarray]  # of one word, of two, and so on

    @classmethod
    def read(cls, lang: str, block: bytes) -> Words:
        line = np.frombuffer(block, np.uint8)
        gap = (line == 32) | (line == 10)
        edge = np.diff(gap.astype(np.int8), prepend=1, append=1)
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        breaks = np.append(np.flatnonzero(line == 10), len(line))
        following = np.append(starts[1:], len(line) + 1)
        joined = breaks[np.searchsorted(breaks[:-1], ends)] > following
        seed = np.uint64(xxhash.xxh3_64_intdigest(lang))
        hashes = [mix(span_hashes(line)(starts, ends) ^ seed)]
        while len(hashes) < LONGEST:
            hashes.append(mix(hashes[-1] * np.uint64(3) + np.roll(hashes[-1], -1)))
        return cls(starts, ends, joined, hashes)

    def likely(self, filters: list[np.ndarray]) -> list[np.ndarray]:
        """Which words begin a frequent phrase of one word, of two, and so on.

        Each filter holds the hashes of frequent phrases, the first those of one word and two, the
        next those of three, then of four and so on. A phrase is only frequent if all parts are.
        """
        found = [passes(filters[0], self.hashes[0])]
        found.append(self.joined & passes(filters[0], self.hashes[1]))
        for bits, hashes in zip(filters[1:], self.hashes[2:]):
            found.append(overlapping(found[-1]) & passes(bits, hashes))
        return found


def overlapping(found: np.ndarray) -> np.ndarray:
    """Which words begin a phrase whose first and last words each leave one that was found."""
    return found & np.append(found[1:], False)


def keys_of(select: Callable[[Words], list[np.ndarray]]) -> KeyReader:
    """A function that reads the chosen hashes of all texts, block by block."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for lang, block in blocks(texts_of(batches)):
            yield from select(Words.read(lang, block))

    return read


def longer_keys(size: int, filters: list[Broadcast[np.ndarray]]) -> KeyReader:
    """A function that reads the hashes of phrases of ``size`` words whose shorter parts are frequent."""

    def select(words: Words) -> list[np.ndarray]:
        shorter = words.likely([f.value for f in filters])[-1]
        return [words.hashes[size - 1][overlapping(shorter)]]

    return keys_of(select)


def texts_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str]]:
    for batch in batches:
        yield from zip(batch["lang"], batch["text"], strict=True)


def leaves_of(lang: str, block: bytes, filters: list[np.ndarray]) -> tuple[int, list[bytes]]:
    """The number of words in a block, and the longest frequent phrase that each begins."""
    words = Words.read(lang, block)
    single, *longer = words.likely(filters)
    first = np.flatnonzero(single)
    last = first + np.sum(longer, axis=0)[first]
    starts, ends = words.starts[first].tolist(), words.ends[last].tolist()
    return len(single), [block[a:b] for a, b in zip(starts, ends, strict=True)]


def packed_leaves(counts: dict[str, Counter], parts: int) -> pd.DataFrame:
    """Leaves and their counts, dealt into parts: a row for each part and language."""
    dealt = defaultdict(lambda: ([], []))
    for lang, found in counts.items():
        for leaf, total in found.items():
            phrase = SPACES.sub(b" ", leaf)
            phrases, totals = dealt[xxhash.xxh3_64_intdigest(phrase) % parts, lang]
            phrases.append(phrase)
            totals.append(total)
    rows = [(*k, b"\n".join(p).decode(), np.array(t, "<i8").tobytes()) for k, (p, t) in dealt.items()]
    return pd.DataFrame(rows, columns=["part", "lang", "phrases", "totals"])


def added_leaves(packed: pd.DataFrame) -> pd.DataFrame:
    """The different leaves of a part, with their counts from all tasks added up."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, lang, phrases, totals in packed.itertuples(index=False):
        own = counts[lang]
        for phrase, total in zip(phrases.split("\n"), np.frombuffer(totals, "<i8").tolist(), strict=True):
            own[phrase] += total
    rows = [(lang, *leaf) for lang, own in counts.items() for leaf in own.items()]
    return pd.DataFrame(rows, columns=["lang", "phrase", "total"])


def subtrees(leaves: pd.DataFrame) -> pd.DataFrame:
    """The nodes of some subtrees: every phrase that leaves begin with, and their total."""
    nodes: Counter = Counter()
    for lang, phrase, whole, total in leaves.itertuples(index=False):
        end = len(phrase)
        while end > 0:
            nodes[lang, phrase[:end], whole] += total
            end = phrase.rfind(" ", 0, end)
        nodes[lang, "", False] += total if not phrase else 0
    rows = [(*node, total) for node, total in nodes.items()]
    return pd.DataFrame(rows, columns=["lang", "phrase", "whole", "total"])


def count_phrases(
    documents: DataFrame, scratch: Scratch, least: int, leaves_per_group: int = 200_000
) -> DataFrame:
    """Exact counts of all phrases of one to five words that occur ``least`` times in a language.

    Returns lang, phrase and total; the empty phrase has the number of all words. Subtrees are
    dealt into groups of about ``leaves_per_group`` leaves. One with more than that is split
    over all groups, and the counts of its parts are added up.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text > ''")
    read = keys_of(lambda w: [w.hashes[0], w.hashes[1][w.joined]])
    filters = [frequent_filter(texts, read, least)]
    for size in range(3, LONGEST + 1):
        filters.append(frequent_filter(texts, longer_keys(size, list(filters)), least))

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, block in blocks(texts_of(batches)):
            words, leaves = leaves_of(lang, block, [f.value for f in filters])
            counts[lang].update(leaves)
            counts[lang][b""] += words
            if sum(map(len, counts.values())) >= LEAVES_AT_ONCE:
                yield packed_leaves(counts, parts)
                counts.clear()
        yield packed_leaves(counts, parts)

    packed = texts.mapInPandas(find, "part bigint, lang string, phrases string, totals binary")
    leaves = scratch.table(
        packed.groupBy("part").applyInPandas(added_leaves, "lang string, phrase string, total bigint")
    )
    groups = leaves.count() // leaves_per_group + 1
    beginning = F.substring_index("phrase", " ", 2)
    # At most one in leaves_per_group leaves can begin such a subtree.
    large = (
        leaves.groupBy("lang", beginning.alias("beginning"))
        .count()
        .where(F.col("count") > leaves_per_group)
        .select("lang", "beginning", F.lit(False).alias("whole"))
    )
    dealt = leaves.withColumn("beginning", beginning).join(F.broadcast(large), ["lang", "beginning"], "left")
    group = F.when(F.col("whole").isNull(), F.xxhash64("lang", "beginning")).otherwise(
        F.xxhash64("lang", "phrase", "total")
    )

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = subtrees(rows[["lang", "phrase", "whole", "total"]])
        complete = nodes["whole"] & nodes["phrase"].str.contains(" ", regex=False)
        return nodes[~complete | (nodes["total"] >= least)].drop(columns="whole")

    return scratch.table(
        dealt.select(
            F.pmod(group, F.lit(groups)).alias("group"),
            "lang",
            "phrase",
            F.coalesce("whole", F.lit(True)).alias("whole"),
            "total",
        )
        .groupBy("group")
        .applyInPandas(build, "lang string, phrase string, total bigint")
        .groupBy("lang", "phrase")
        .agg(F.sum("total").alias("total"))
        .where((F.col("total") >= least) | (F.col("phrase") == ""))
    )


def joined_words(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score each phrase by its worst cut into two parts, and drop what longer phrases explain."""
    phrases = counts.where(F.instr("phrase", " ") > 0).select(
        "lang", "phrase", F.col("total").alias("a"), F.split("phrase", " ").alias("words")
    )
    size = F.size("words")
    first, rest = (
        counts.select("lang", F.col("phrase").alias(part), F.col("total").alias(name))
        for part, name in (("first", "l"), ("rest", "r"))
    )
    everything = counts.where("phrase = ''").select("lang", F.col("total").alias("n"))
    cuts = (
        phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", joined_words(1, F.col("k")).alias("first"), joined_words(F.col("k") + 1, size).alias("rest"))
        .join(first, ["lang", "first"])
        .join(rest, ["lang", "rest"])
        .join(everything, "lang")
        # Products of three counts need more than 64 bits.
        .withColumn("score", F.expr("(a * cast(1000 as decimal(38,0)) * n) div (l * cast(r as decimal(20,0)))"))
    )
    worst = F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")
    inner = F.explode(F.sequence(F.lit(2), size - 1))
    explained = (
        phrases.where(size > 2)
        .select("lang", "a", "words", inner.alias("length"))
        .select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at"))
        .select("lang", joined_words(F.col("at"), F.col("length")).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("in_longer"))
    )
    return (
        cuts.groupBy("lang", "phrase")
        .agg(worst)
        .select("lang", "phrase", "cut.*")
        .join(explained, ["lang", "phrase"], "left")
        .where("in_longer is null or in_longer < a")
        .drop("in_longer", "k")
    )


def mine_collocations(documents: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to five words in each language, by how much they belong together.

    Texts are split into pieces at ``.,;:!?`` and line ends, pieces into words at spaces and tabs,
    with A-Z lower-cased. A phrase that occurs a times, cut into parts that occur l and r times
    among n words, scores floor(1000 * a * n / (l * r)); its lowest cut counts. Phrases with fewer
    than ``least`` occurrences are left out, and so are those that a longer phrase contains
    whenever they occur.

    Returns lang, rank (from 1), phrase, a, l, r, n and score. Ties in score go to the more
    frequent phrase, then to the first in byte order. Documents without lang count as ``und``. Null
    and empty texts have no words; repeated rows count each time; an empty table gives no rows;
    other columns are ignored.
    """
    with Scratch(documents.sparkSession, "phrases") as scratch:
        scored = score_phrases(count_phrases(documents, scratch, least))
        place = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        return materialize(
            scored.withColumn("rank", place)
            .where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
        )
