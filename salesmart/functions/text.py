"""Text expressions: name joins and collation-aware matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source tables compare text ignoring letter case and accents; Spark's
# ICU collation with the same behaviour.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, as stored; NULL if either is NULL."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def matches_ignoring_case_accents(col: Column | str, value: str) -> Column:
    """Equality the way the source collation compares text: letter case and
    accents are ignored; white space counts."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, CASE_ACCENT_INSENSITIVE) == F.lit(value)


def folded(col: Column | str) -> Column:
    """A grouping value under the case- and accent-insensitive collation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, CASE_ACCENT_INSENSITIVE)
