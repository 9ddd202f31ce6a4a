"""Lenient parsing of date cells.

Workbook cells hold typed datetimes rendered as ``2012-10-10 00:00:00``, plain dates, and
assorted junk. A cell counts as a date when its first ten characters are a four-digit year, a
one- or two-digit month and a one- or two-digit day joined by ``-`` that form a real calendar
day. Anything else is null; nothing raises, even under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of the first ten characters of a parsable date cell.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def lenient_date(col: Column | str) -> Column:
    """Parse the first ten characters of ``col`` as year-month-day, or give null."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(DATE_PREFIX_PATTERN), F.try_to_date(head, "yyyy-M-d"))
