"""Row fingerprints.

A row's content hash is the SHA-256 of its canonical text: each hashed field trimmed of edge
white space (strings) or rendered as ``YYYY-MM-DD`` (dates), nulls written as ``__NULL__``, the
fields joined by U+001F. The key is never hashed, so equal content hashes equally in every
release, and padding a name with spaces never changes its hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termvault.functions.text import strip_ws

# Placeholder for a null field and separator between fields in the canonical text.
NULL_TOKEN = "__NULL__"
FIELD_SEPARATOR = "\x1f"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_field(col: Column | str) -> Column:
    """One field of the canonical text: trimmed text, ISO date, or the null token."""
    return F.coalesce(strip_ws(_as_col(col).cast("string")), F.lit(NULL_TOKEN))


def canonical_text(cols: Sequence[Column | str]) -> Column:
    """The text a row's fingerprint is taken over, fields in the given order."""
    return F.concat_ws(FIELD_SEPARATOR, *[canonical_field(c) for c in cols])


def content_hash(cols: Sequence[Column | str]) -> Column:
    """SHA-256 of the canonical text as 64 lower-case hexadecimal characters.

    The text is never null, but Spark takes every digest for one that may be. With a default, it
    knows that this one isn't, and needn't compute it to look for nulls.
    """
    return F.coalesce(F.sha2(canonical_text(cols), 256), F.lit(""))
