"""Column-level functions shared by the jobs."""

from fundspark.functions.text import normalize_ticker, fixed2, fixed2_or_empty, percent2
from fundspark.functions.dates import parse_compact_date

__all__ = ["normalize_ticker", "fixed2", "fixed2_or_empty", "percent2", "parse_compact_date"]
