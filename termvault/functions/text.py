"""Unicode-aware trimming.

Spark's ``trim`` removes only U+0020, so codes padded with tabs, no-break spaces or ideographic
spaces would keep their padding. These helpers trim an explicit character set with ``btrim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 Unicode white-space characters removed from both ends of codes, names and hash input:
# U+0009 to U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Header labels and sheet names are trimmed like Python's str.strip(), which also removes the
# information separators U+001C to U+001F.
LABEL_WHITESPACE = WHITESPACE + "\u001c\u001d\u001e\u001f"


def strip_ws(col: Column | str) -> Column:
    """Remove the 25 white-space characters from both ends; inner spaces are kept."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def strip_label(col: Column | str) -> Column:
    """Trim a header label or sheet name the way labels are compared."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(LABEL_WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_ws(c) == F.lit(""))
