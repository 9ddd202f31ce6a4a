"""Token counts by Viterbi search over a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import functools
import os

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.llm.memory import Memory

SPACE = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0  # an unknown letter scores this much below the worst piece
CACHED_WORDS = 300_000
COUNT_SCHEMA = "n_tokens bigint, n_unknown bigint"


class UnigramCounter:
    """Counts the pieces of the best-scored segmentation of a text.

    ``scores`` has the score of every piece. Of equally good segmentations of a prefix, the one
    whose last piece is longest wins. Letters that no piece covers count as unknown, and
    neighbouring ones as one token. No piece holds a space after its first letter, so words are
    counted one by one, each with the space before it.
    """

    def __init__(self, scores: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.words = Memory(self._count_word, CACHED_WORDS)

    def _count_word(self, word: str) -> tuple[int, int]:
        text = SPACE + word
        # For each prefix: score, pieces, unknown tokens, whether it ends in an unknown letter.
        best = [(0.0, 0, 0, False)]
        matches = self.automaton.iter(text)
        end, found = next(matches, (len(text), None))
        for at in range(len(text)):
            chosen = None
            single = False
            while end == at:
                size, gain = found
                score, pieces, unknown, _ = best[at + 1 - size]
                single |= size == 1
                if chosen is None or score + gain > chosen[0]:
                    chosen = (score + gain, pieces + 1, unknown, False)
                end, found = next(matches, (len(text), None))
            if not single:
                score, pieces, unknown, open_ended = best[at]
                if chosen is None or score + self.unknown > chosen[0]:
                    new = not open_ended
                    chosen = (score + self.unknown, pieces + new, unknown + new, True)
            best.append(chosen)
        return best[-1][1:3]

    def count(self, text: str) -> tuple[int, int]:
        """Tokens of a text, and how many of them are unknown."""
        if not text:
            return 0, 0
        # A text that begins with a space isn't given another one.
        counts = list(map(self.words.__getitem__, text.removeprefix(" ").split(" ")))
        return sum(c[0] for c in counts), sum(c[1] for c in counts)


def piece_scores(model: str) -> dict[str, float]:
    """The scores of all ordinary pieces in a sentencepiece model file."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    special = (pieces.is_control, pieces.is_unknown, pieces.is_byte, pieces.is_unused)
    found = {
        pieces.id_to_piece(i): pieces.get_score(i)
        for i in range(pieces.get_piece_size())
        if not any(test(i) for test in special)
    }
    return {p: s for p, s in found.items() if SPACE not in p[1:]}


@functools.cache
def counter(model: str) -> UnigramCounter:
    """The counter of a model file, made once in each Python process."""
    return UnigramCounter(piece_scores(model))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """Add the number of unigram tokens of every whole text.

    ``model`` is the path of a sentencepiece file, readable on every executor, whose pieces and
    scores serve as the vocabulary. Returns per row: doc_id, n_chars (code points), n_tokens and
    n_unknown. A null or empty text has none. Repeated rows give repeated results; other
    columns are ignored.
    """

    @F.pandas_udf(COUNT_SCHEMA)
    def count(texts: pd.Series) -> pd.DataFrame:
        tokens = counter(model).count
        return pd.DataFrame([tokens(t or "") for t in texts], columns=["n_tokens", "n_unknown"])

    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return documents.select("doc_id", length.alias("n_chars"), count("text").alias("c")).select(
        "doc_id", "n_chars", "c.*"
    )
