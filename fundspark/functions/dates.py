"""Strict parsing of compact YYYYMMDD dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_date(c: Column | str) -> Column:
    """Parse ``YYYYMMDD`` text; anything else (dashes, letters, impossible
    days, empty) gives null instead of an error.

    The value must be exactly eight ASCII digits and must print back to the
    same text, which rejects lenient resolutions such as February 30.
    """
    s = (F.col(c) if isinstance(c, str) else c).cast("string")
    parsed = F.try_to_date(s, "yyyyMMdd")
    ok = s.rlike("^[0-9]{8}$") & (F.date_format(parsed, "yyyyMMdd") == s)
    return F.when(ok, parsed)


def is_compact_date(c: Column | str) -> Column:
    """True when ``c`` is a valid YYYYMMDD date (false, never null, otherwise)."""
    return parse_compact_date(c).isNotNull()
