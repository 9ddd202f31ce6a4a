"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The last token of the BPE encoding of a prefix is unique, and a token sequence is the BPE
encoding of its text exactly if every two neighbouring tokens are compatible: merging their
joined bytes gives the same two tokens. So one pass over a piece, storing the last token of
every prefix, replaces the merge loop. A suffix automaton of the vocabulary names the tokens
that end at each position.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import struct
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.llm.memory import Memory

NEVER = 1 << 40  # merge rank of pairs that never merge
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Splits text into the pieces that byte-level BPE encodes one by one.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
    rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
SPACE_THEN_WHITE = regex.compile(f" [{WHITE}]")
# What one Python process remembers at most, twice over: encoded words, compatible pairs of tokens
# and last tokens of prefixes up to some length.
CACHED_WORDS = 200_000
CACHED_PAIRS = 300_000
CACHED_PREFIXES = 400_000
LONGEST_PREFIX = 48

ENCODED_SCHEMA = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class VocabularyAutomaton:
    """Suffix automaton of all tokens: names the tokens that end at each byte of a piece."""

    def __init__(self, tokens: dict[bytes, int]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.token = [-1]
        for text, token in tokens.items():
            state = 0
            for byte in text:
                state = self._extend(state, byte)
            self.token[state] = token
        self._ending: dict[int, tuple[tuple[int, int], ...]] = {-1: (), 0: ()}

    def _state(self, follow: dict[int, int], link: int, length: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.token.append(-1)
        return len(self.next) - 1

    def _split(self, state: int, byte: int, target: int) -> int:
        """Give the strings of ``target`` that end in ``state`` + ``byte`` a state of their own."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(byte) == target:
            self.next[state][byte] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, byte: int) -> int:
        known = self.next[last].get(byte)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, byte, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and byte not in self.next[last]:
            self.next[last][byte] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][byte]
            if self.length[target] != self.length[last] + 1:
                target = self._split(last, byte, target)
            self.link[new] = target
        return new

    def _ending_in(self, state: int) -> tuple[tuple[int, int], ...]:
        found = self._ending.get(state)
        if found is None:
            found = self._ending_in(self.link[state])
            if self.token[state] >= 0:
                found = ((self.token[state], self.length[state]), *found)
            self._ending[state] = found
        return found

    def step(self, state: int, size: int, byte: int) -> tuple[int, int]:
        """Read one more byte: the state of the longest suffix in any token, and its length."""
        follow = self.next
        while state and byte not in follow[state]:
            state = self.link[state]
            size = self.length[state]
        state = follow[state].get(byte, 0)
        return state, size + 1 if state else 0

    def ending(self, state: int, size: int) -> tuple[tuple[int, int], ...]:
        """(token, length) of every token that ends here, longest first."""
        return self._ending_in(state if size == self.length[state] else self.link[state])


class WordwiseEncoder:
    """Encodes text word by word and remembers the ids of words used lately.

    ``encode_word`` gives the ids of one word, ``special`` the ids of the special tokens, which
    stand for themselves wherever a text holds them.
    """

    def __init__(
        self,
        encode_word: Callable[[str], list[int]],
        special: dict[str, int],
        cached_words: int = CACHED_WORDS,
    ):
        self.special = special
        self._special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")"
        )

        def pack(word: str) -> bytes:
            ids = encode_word(word)
            return struct.pack(f"<{len(ids)}I", *ids)

        self.words = Memory(lambda word: pack(" " + word), cached_words)
        self.starts = Memory(pack, cached_words // 4)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        found = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                found.append(self.special[part].to_bytes(4, "little"))
            elif SPACE_THEN_WHITE.search(part):
                found += map(self.starts.__getitem__, PIECES.findall(part))
            elif part:
                # A space before anything but white space always begins a piece.
                first, *words = part.split(" ")
                found.append(self.starts[first])
                found += map(self.words.__getitem__, words)
        return b"".join(found)


class BytePairEncoder(WordwiseEncoder):
    """Encodes and decodes text with a byte-level BPE vocabulary file (tokenizers' JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        tokens = {bytes(letters[c] for c in t): i for t, i in vocab.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        super().__init__(self._encode_word, special)
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.made_of[vocab[left + right]] = (*pair, rank)
        self.bytes_of = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for text, i in tokens.items():
            self.bytes_of[i] = text
        for text, i in special.items():
            self.bytes_of[i] = text.encode()
        self.automaton = VocabularyAutomaton(tokens)
        self.edges: tuple[dict, dict] = ({}, {})
        self.pairs = Memory(self._compatible, CACHED_PAIRS)
        self.prefixes = Memory(self._last_token, CACHED_PREFIXES)

    def _edge(self, token: int, side: int) -> tuple[tuple[int, int], ...]:
        """The symbols at one edge of a token while it is merged, each with the rank ending it."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge = ((token, NEVER),)
            if token in self.made_of:
                *parts, rank = self.made_of[token]
                inner = self._edge(parts[side], side)
                edge = (*inner[:-1], (inner[-1][0], rank), *edge)
            self.edges[side][token] = edge
        return edge

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens gives just these two tokens.

        It doesn't if symbols on both sides of their border merge while both exist. Among merges
        of one rank the leftmost comes first.
        """
        a, b = self._edge(pair[0], 1), self._edge(pair[1], 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self.rank.get((x, y), NEVER)
            if rank < x_ends and rank <= y_ends and rank < NEVER:
                return False
            if x_ends <= y_ends:
                if x_ends == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def _last_token(self, prefix: bytes) -> tuple[int, int, int, int]:
        """Automaton state, length of its match, last token and its length for one prefix."""
        prefixes, pairs, automaton = self.prefixes, self.pairs, self.automaton
        state, size, _, _ = prefixes[prefix[:-1]] if len(prefix) > 1 else (0, 0, -1, 0)
        state, size = automaton.step(state, size, prefix[-1])
        for token, length in automaton.ending(state, size):
            before = prefix[:-length]
            if not before or pairs[prefixes[before][2], token]:
                return state, size, token, length
        raise ValueError(f"no token ends {prefix!r}")

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece: the last token of every prefix, then back from the end.

        Words share many prefixes, so the last tokens of short ones are remembered.
        """
        ids = []
        if len(piece) <= LONGEST_PREFIX:
            while piece:
                _, _, token, length = self.prefixes[piece]
                ids.append(token)
                piece = piece[:-length]
            return ids[::-1]
        last, state, size = [(-1, 0)], 0, 0
        for end, byte in enumerate(piece, 1):
            state, size = self.automaton.step(state, size, byte)
            for found in self.automaton.ending(state, size):
                before = end - found[1]
                if not before or self.pairs[last[before][0], found[0]]:
                    last.append(found)
                    break
        end = len(piece)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _encode_word(self, word: str) -> list[int]:
        if (word[:1] == " " or word[:1].isalpha()) and word[1:].isalpha():
            return self.encode_piece(word.encode())  # letters alone are always one piece
        encode = self.encode_piece
        return [i for piece in PIECES.findall(word) for i in encode(piece.encode())]

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace")


@functools.cache
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, made once in each Python process."""
    return BytePairEncoder(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text and decode its ids again; return counts and digests.

    ``vocabulary`` is the path of a byte-level BPE file, readable on every executor. Returns per
    row: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8). A null text counts as empty: no tokens and
    the digest of no bytes. Repeated rows give repeated results; other columns are ignored.
    """

    @F.pandas_udf(ENCODED_SCHEMA)
    def encode(texts: pd.Series) -> pd.DataFrame:
        bpe = encoder(vocabulary)
        rows = []
        for text in texts:
            ids = bpe.encode(text or "")
            decoded = bpe.decode(ids).encode()
            rows.append((len(ids) // 4, *(hashlib.sha256(x).hexdigest() for x in (ids, decoded))))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", encode("text").alias("e")).select("doc_id", "e.*")
