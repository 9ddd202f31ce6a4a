"""Fast byte-level BPE ids of whole texts, from the same vocabulary file as the exact encoder."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import numpy as np
import tiktoken

from termvault.llm.bpe import WHITE, byte_letters

PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LONG_GAP = re.compile(f"[{WHITE}]{{10000,}}")


class FastEncoder:
    """Encodes whole texts with a byte-level vocabulary whose merges are in the order of its ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        merged = [vocab[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids don't follow the order of merges")
        letters = byte_letters()
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.encoding = tiktoken.Encoding(
            path,
            pat_str=PIECES,
            mergeable_ranks={token: i for i, token in self.tokens.items()},
            special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the strings of special tokens in it stand for these tokens."""
        return self._encode(text, lambda part: self.encoding.encode_to_numpy(part, allowed_special="all"))

    def encode_plain(self, text: str) -> np.ndarray:
        """The ids of a text in which the strings of special tokens are text like any other."""
        return self._encode(text, lambda part: self.encoding.encode_to_numpy(part, disallowed_special=()))

    def _encode(self, text: str, encode: Callable[[str], np.ndarray]) -> np.ndarray:
        try:
            return encode(text).astype("<u4", copy=False)
        except ValueError:  # white space too long for the pattern of pieces
            parts, start = [], 0
            for gap in LONG_GAP.finditer(text):
                # It is one piece, except for a last character before more text.
                end = gap.end() - (gap.end() < len(text))
                piece = self._whole.encode_to_numpy(text[gap.start() : end], disallowed_special=())
                parts += [encode(text[start : gap.start()]), piece]
                start = end
            return np.concatenate([*parts, encode(text[start:])]).astype("<u4")

    @functools.cached_property
    def _whole(self) -> tiktoken.Encoding:
        """The same vocabulary for texts that are one piece."""
        ranks = {token: i for i, token in self.tokens.items()}
        return tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


@functools.cache
def fast_encoder(path: str) -> FastEncoder:
    """The encoder of a vocabulary file, made once in each Python process."""
    return FastEncoder(path)
