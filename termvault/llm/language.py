"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 5  # characters of the longest n-gram
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
UNDETERMINED = "und"
LANGUAGE_SCHEMA = "lang_pred string, score double, cross_entropy double, rejected boolean"
FALSE_REJECTIONS = 0.02  # highest share of labelled texts beyond the limit of their language
SLICE_CHARS = 250_000  # characters scored at once, which take about 150 bytes each
FRACTION = 1 << 16  # scores are added up in whole fractions of a bit, in any order alike


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def characters(text: str | None) -> np.ndarray:
    """Code points of a text in lower case, with one space for each stretch without letters."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)
    return codes[letter | np.concatenate([[True], letter[:-1]])]


def joined(texts: list[np.ndarray], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, and where each one starts in it.

    Before each text stand ``order`` zeros, so that no n-gram reaches into the text before.
    """
    gap = np.zeros(order, "<u4")
    lengths = np.array([len(t) for t in texts])
    return np.concatenate([x for t in texts for x in (gap, t)]), np.cumsum(lengths + order) - lengths


def ngram_hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams ending at each character, for n from 0 to ``order``.

    An n-gram's hash follows from that of its first n - 1 characters, its context. Positions
    with fewer than n characters before them hold hashes of shorter n-grams.
    """
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    hashes = [np.zeros(len(codes), np.uint64)]
    for _ in range(order):
        context = np.concatenate([np.zeros(1, np.uint64), hashes[-1][:-1]])
        hashes.append((context + np.uint64(1)) * MULTIPLIER + mixed)
    return hashes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def spread(length):
    """How much the cross-entropy of texts of one length varies: between texts and by chance."""
    return 0.2 + length**-0.5


@dataclass
class CharacterModels:
    """One model per language over shared sorted arrays of n-gram hashes.

    ``keys[n]`` are the hashes of all n-grams of any language; ``log2p[n]`` has each one's log
    probability in every language; ``backoff[n]`` has the log weight that an n-gram, as a
    context, gives to shorter contexts.
    """

    languages: list[str]
    keys: list[np.ndarray]
    log2p: list[np.ndarray]
    backoff: list[np.ndarray]
    typical: np.ndarray | None = None  # mean cross-entropy of each language's own texts
    slack: np.ndarray | None = None  # how far above it a text may lie, in units of its spread

    @classmethod
    def fit(cls, texts: dict[str, list[str]], order: int = ORDER) -> CharacterModels:
        languages = sorted(texts)
        seen = []  # by language, by n: hashes, contexts and shorter forms of its n-grams
        for language in languages:
            codes, starts = joined([characters(t) for t in texts[language]], order)
            hashes = ngram_hashes(codes, order)
            counted = codes > 0
            counted[starts - 1] = True  # the gap itself is the context of a text's first letter
            counted = np.flatnonzero(counted)
            grams = []
            for n in range(1, order + 1):
                keys, first, count = np.unique(
                    hashes[n][counted], return_index=True, return_counts=True
                )
                first = counted[first]
                grams.append((keys, hashes[n - 1][first - 1], hashes[n - 1][first], count))
            seen.append(grams)
        keys = [np.zeros(1, np.uint64)]
        log2p = [np.full((1, len(languages)), -np.log2(2000.0))]  # any of about 2,000 letters
        backoff = []
        for n in range(1, order + 1):
            union, where = np.unique(
                np.concatenate([g[n - 1][0] for g in seen]), return_index=True
            )
            context = np.concatenate([g[n - 1][1] for g in seen])[where]
            shorter = np.concatenate([g[n - 1][2] for g in seen])[where]
            p = np.zeros((len(union), len(languages)))
            weight = np.zeros((len(keys[-1]), len(languages)))
            below = 2.0 ** log2p[-1][_find(keys[-1], shorter)[0]] if n > 1 else 2.0 ** log2p[0]
            for k, grams in enumerate(seen):
                own, own_context, _, count = grams[n - 1]
                if n < order:  # in how many contexts it occurs, not how often
                    longer = grams[n][2]
                    count = np.bincount(_find(own, longer)[0], minlength=len(own))
                    count = np.maximum(count, 1)
                ones, twos = (count == 1).sum(), (count == 2).sum()
                discount = ones / (ones + 2 * twos) if ones else 0.5
                at = _find(keys[-1], own_context)[0] if n > 1 else np.zeros(len(own), int)
                total = np.bincount(at, count, len(keys[-1]))
                followers = np.bincount(at, minlength=len(keys[-1]))
                left = np.where(total > 0, discount * followers / np.maximum(total, 1), 1.0)
                weight[:, k] = np.log2(left)
                own_at = np.searchsorted(union, own)
                p[own_at, k] = (count - discount) / total[at]
                of = _find(keys[-1], context)[0] if n > 1 else np.zeros(len(union), int)
                p[:, k] += left[of] * (below[:, k] if n > 1 else below[0, k])
            keys.append(union)
            log2p.append(np.log2(p))
            backoff.append(weight)
        return cls(languages, keys, log2p, backoff)

    def cross_entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """Mean bits per character of each text (as ``characters``) in every language."""
        order = len(self.keys) - 1
        lengths = np.array([len(t) for t in texts])
        codes, starts = joined(texts, order)
        hashes = ngram_hashes(codes, order)
        scores = np.empty((len(hashes[0]), len(self.languages)), np.float32)
        scores[codes == 0] = 0
        todo = np.flatnonzero(codes)
        extra = np.zeros((len(todo), len(self.languages)), np.float32)
        for n in range(order, 0, -1):
            at, found = _find(self.keys[n], hashes[n][todo])
            scores[todo[found]] = self.log2p[n][at[found]] + extra[found]
            todo, extra = todo[~found], extra[~found]
            if n > 1:
                at, found = _find(self.keys[n - 1], hashes[n - 1][todo - 1])
                extra[found] += self.backoff[n - 1][at[found]]
        scores[todo] = self.log2p[0][0] + extra
        bits = np.add.reduceat(np.rint(scores * -FRACTION).astype(np.int64), starts)
        return bits / FRACTION / lengths[:, None]

    def calibrate(self, texts: dict[str, list[str]]) -> None:
        """Learn from other labelled texts how high a language's own cross-entropies get.

        The limit is twice the distance that all but ``FALSE_REJECTIONS`` of them keep, so a few
        wrong labels or garbled texts don't move it.
        """
        self.typical = np.zeros(len(self.languages))
        self.slack = np.full(len(self.languages), np.inf)
        for k, language in enumerate(self.languages):
            own = [c for t in texts.get(language, []) if len(c := characters(t)) > 1]
            if own:
                bits = self.cross_entropies(own)[:, k]
                self.typical[k] = np.median(bits)
                above = (bits - self.typical[k]) / spread(np.array([len(c) for c in own]))
                usual = np.quantile(above, 1 - FALSE_REJECTIONS, method="inverted_cdf")
                self.slack[k] = 2 * max(usual, 1.0)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language, confidence, cross-entropy and rejection of each text."""
        rows = []
        codes: list[np.ndarray] = []

        def score() -> None:
            bits = self.cross_entropies(codes)
            best = bits.argmin(axis=1)
            for k, own, c in zip(best, bits, codes, strict=True):
                if len(c) < 2:
                    rows.append((UNDETERMINED, 0.0, None, True))
                    continue
                odds = np.exp2((own[k] - own) * min(len(c), 50)).sum()
                above = (own[k] - self.typical[k]) / spread(len(c))
                rows.append((self.languages[k], 1 / odds, own[k], bool(above > self.slack[k])))
            codes.clear()

        size = 0
        for text in texts:
            codes.append(characters(text))
            size += len(codes[-1])
            if size > SLICE_CHARS:
                score()
                size = 0
        if codes:
            score()
        return pd.DataFrame(rows, columns=["lang_pred", "score", "cross_entropy", "rejected"])


def labelled_texts(
    documents: DataFrame, per_language: int, longest: int
) -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """About ``per_language`` different texts of each label, dealt 3 to 1 into two samples.

    Texts are chosen by their hash, whatever their place in the table. Of a text with more than
    ``longest`` characters, as many are taken from a place that its hash chooses, too.
    """
    room = F.greatest(F.length("text") - longest, F.lit(0)) + 1
    labelled = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang",
        F.substring("text", F.pmod(F.xxhash64("text"), room).cast("int") + 1, F.lit(longest)).alias("text"),
    )
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}, {}
    share = F.create_map(
        *(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n)))
    )
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(chance < share[F.col("lang")]).select("lang", "text").distinct()
    fit: dict[str, list[str]] = {}
    test: dict[str, list[str]] = {}
    for i, row in enumerate(sorted(chosen.collect())):
        (test if i % 4 == 3 and row["lang"] in fit else fit).setdefault(row["lang"], []).append(
            row["text"]
        )
    return fit, test


def identify_languages(
    documents: DataFrame,
    labelled: DataFrame,
    per_language: int = 600,
    longest: int = 20_000,
) -> DataFrame:
    """Add lang_pred, score, cross_entropy and rejected to ``documents``.

    One character model per value of ``labelled.lang`` is fitted on about ``per_language``
    texts, each by at most ``longest`` of its characters, which bounds both the sample and the models that
    every task receives. A text gets the language with the lowest cross-entropy per character
    over its whole length. It is rejected if that lies twice as far above the language's usual
    value as 98 % of held-back labelled texts stay, with room for its length; short texts vary
    more. So at most about 2 % of a language's own texts are rejected.

    A text's result depends on nothing but the text and the models, so repeated rows get equal
    results, and an empty table gives no rows. A text that is null or has no letter gets ``und``, score 0 and is rejected, and so does
    every text if nothing is labelled. Columns of ``documents`` named like the new ones are
    replaced. Predictions use the text alone.
    """
    fit, test = labelled_texts(labelled, per_language, longest)
    others = documents.drop("lang_pred", "score", "cross_entropy", "rejected")
    if not fit:
        return others.select(
            "*",
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(None).cast("double").alias("cross_entropy"),
            F.lit(True).alias("rejected"),
        )
    models = CharacterModels.fit(fit)
    models.calibrate(test)
    shared = documents.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(LANGUAGE_SCHEMA)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    # Called nondeterministic so that a filter on its result doesn't compute it a second time.
    return others.withColumn("_language", predict.asNondeterministic()("text")).select(
        *(others[c] for c in others.columns), "_language.*"
    )
