"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (never inference) keeps types stable across
loads, lets Parquet prune columns, and makes a malformed file fail loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw layouts as the tables arrive: dates of the fund tables are text
# (YYYYMMDD) and are parsed and validated by the ingest jobs.
RAW_SCHEMAS: dict[str, str] = {
    "fund_scores": (
        "ticker string, as_of string, ret_1m double, ret_3m double, ret_1y double, "
        "sharpe_z double, vol_z double, drawdown_z double, corr_z double, tracking_z double"
    ),
    "dividends": "div_id bigint, ticker string, amount double, ex_date string, pay_freq string",
    "securities": "ticker string, market_cap double, sector string, industry string",
    "prices": (
        "ticker string, trade_date date, open double, high double, low double, close double, "
        "adj_close double, volume bigint, loaded_at timestamp"
    ),
    "holdings": "portfolio_id bigint, ticker string, value double",
    "holdings_loads": "portfolio_id bigint, ticker string, value double, loaded_at timestamp",
    "goals": "portfolio_id bigint, target_return double, max_volatility double, new_cash double",
    "indicator_catalog": "position int, name string, symbol string",
    "indicator_bars": (
        "symbol string, trade_date date, open double, high double, low double, close double, volume bigint"
    ),
    "fund_requests": "request_id bigint, position int, ticker string",
    "fund_profiles": "ticker string, info string",
    "news_payloads": "payload_id bigint, fetched_at timestamp, lang string, body string",
    "model_responses": "request_id bigint, attempt int, received_at timestamp, body string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))
