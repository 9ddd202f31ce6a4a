"""Sets of word shingles and their HyperMinHash registers."""

from __future__ import annotations

import numpy as np

WORDS = 5  # words of a shingle
REGISTERS = 128
BAND_ROWS = 4
BANDS = REGISTERS // BAND_ROWS
MANTISSA_BITS = 10
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_BASE = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            _powers[k] = np.concatenate(
                [np.ones(1, np.uint64), np.cumprod(np.full(2 * n, base, np.uint64))]
            )
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(line: np.ndarray):
    """A function that hashes the spans of a byte array from their starts and ends."""
    power, inverse = _power(len(line) + 1)
    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum((line + np.uint64(1)) * power[:-1], dtype=np.uint64)]
    )
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct five-word shingles.

    Words are split at ASCII white space, with A-Z lower-cased. A text with one to four words is
    one shingle as a whole; a text without words has none.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    line = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(line == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) >= WORDS:
        starts, ends = starts[: len(words) - WORDS + 1], ends[WORDS - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(span_hashes(line)(starts, ends))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted shingle set.

    The top seven bits of a hash choose its register. A register keeps the smallest of the other
    bits in 16 bits: one more than the count of leading zeros, then the next ten bits inverted.
    Registers without a shingle hold 0.
    """
    found = np.zeros(REGISTERS, np.uint16)
    bucket = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = shingles[first] & np.uint64((1 << 57) - 1)
    # Exact for the leading bits that matter: at most 53 bits follow the first set bit.
    size = np.frexp(rest.astype(np.float64))[1]
    size = np.where(rest >> np.maximum(size, 1).astype(np.uint64) - np.uint64(1) == 0, size - 1, size)
    zeros = np.minimum(57 - size, 62)
    body = np.where(
        size > MANTISSA_BITS,
        rest >> np.maximum(size - 1 - MANTISSA_BITS, 0).astype(np.uint64),
        rest << np.maximum(MANTISSA_BITS + 1 - size, 0).astype(np.uint64),
    )
    mantissa = (1 << MANTISSA_BITS) - 1 - (body.astype(np.int64) & ((1 << MANTISSA_BITS) - 1))
    found[bucket[first]] = (zeros + 1) << MANTISSA_BITS | mantissa
    return found


def band_keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and hashes of the bands that hold any shingle."""
    bands = found[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.full(BANDS, 0, np.uint64)
    for column in bands.T:
        keys = mix(keys * _BASE + column + np.uint64(1))
    filled = np.flatnonzero(bands.any(axis=1))
    return filled, keys[filled].astype(np.int64)


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set to others, estimated from their registers.

    Corrected for registers that are equal by chance: minima with as many leading zeros share
    their mantissa in one of 1,024 cases, and a third of the pairs have as many.
    """
    chance = 2.0**-MANTISSA_BITS / 3
    filled = ((others > 0) | (one > 0)).sum(axis=1)
    equal = ((others == one) & (one > 0)).sum(axis=1) / np.maximum(filled, 1)
    return np.maximum(0.0, (equal - chance) / (1 - chance))


def overlap_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets overlap by at least ``percent`` of their union."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (small + large - both)
