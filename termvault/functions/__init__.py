"""Column expressions shared by every job: trimming, lenient dates and content hashes."""

from termvault.functions.dates import lenient_date
from termvault.functions.hashing import canonical_text, content_hash
from termvault.functions.text import LABEL_WHITESPACE, WHITESPACE, strip_label, strip_ws

__all__ = [
    "LABEL_WHITESPACE",
    "WHITESPACE",
    "canonical_text",
    "content_hash",
    "lenient_date",
    "strip_label",
    "strip_ws",
]
