"""String expressions: ticker normalization and fixed-point formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: ASCII blanks and controls
# (\s), Unicode separators such as U+3000 ideographic space (\p{Z}) and
# U+0085 next line.
EDGE_WHITESPACE = r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove all leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def normalize_ticker(c: Column | str) -> Column:
    """Trim all white space and upper-case; idempotent, null stays null."""
    return F.upper(strip_whitespace(c))


def fixed2(c: Column | str) -> Column:
    """Two-decimal text without grouping separators (null stays null).

    Rounds half up on the decimal value, so 0.125 prints as 0.13.
    """
    x = _col(c).cast("double")
    # format_string would print a null argument as text, so nulls stay null here.
    return F.when(x.isNotNull(), F.format_string("%.2f", F.round(x, 2)))


def fixed2_or_empty(c: Column | str) -> Column:
    """Two-decimal text, or an empty field for null."""
    return F.coalesce(fixed2(c), F.lit(""))


def fixed2_or_na(c: Column | str) -> Column:
    """Two-decimal text, or ``n/a`` for null."""
    return F.coalesce(fixed2(c), F.lit("n/a"))


def percent2(c: Column | str) -> Column:
    """A fraction as a percentage with two decimals and a % sign, ``n/a`` for null."""
    return F.coalesce(F.concat(fixed2(_col(c) * 100), F.lit("%")), F.lit("n/a"))
