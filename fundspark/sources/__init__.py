"""Readers and writers for the fund tables."""

from fundspark.sources.tables import RAW_SCHEMAS, read_table
from fundspark.sources.files import read_csv, read_csv_encoded, write_result

__all__ = ["RAW_SCHEMAS", "read_table", "read_csv", "read_csv_encoded", "write_result"]
