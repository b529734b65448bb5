"""Ingest jobs: raw loads to typed, normalized, repeat-free tables.

Each job has a query form (returns the clean DataFrame) and a write form
that overwrites its output folders, so a rerun after a stop leaves exactly
one copy of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators import cleaning
from fundspark.operators.frames import conform_columns
from fundspark.plans.base import FundTables
from fundspark.plans.sql_views import CLEAN_DIVIDENDS, CLEAN_PRICES, CLEAN_SCORES, CLEAN_SECURITIES, NORMALIZED_TICKER, with_views
from fundspark.sources.files import KOREAN_LEGACY_CHARSET, read_csv_encoded, write_result
from fundspark.sources.tables import RAW_SCHEMAS


def fund_scores_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fund metric snapshots: normalized tickers, parsed dates, NaN as
    null, exact repeats once, restatements kept."""
    return FundTables(spark, tables_dir).scores


def dividends_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per real dividend payment (double loads keep the smallest div_id)."""
    return FundTables(spark, tables_dir).dividends


def securities_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized security master with distinct rows."""
    return FundTables(spark, tables_dir).securities


def prices_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current bar per ticker and day after restatements and late loads."""
    return FundTables(spark, tables_dir).prices


def holdings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One position per portfolio and ticker with its value and lot count."""
    return FundTables(spark, tables_dir).positions.select("portfolio_id", "ticker", "value", "n_lots")


#: Header names of the fund code in each extract; all other columns are found by their own names.
CODE_COLUMNS = {"fund_scores": ["ETF_IEM_CD", "ETF_TCK_CD"], "dividends": ["ETF_TCK_CD"], "securities": ["TCK_IEM_CD"]}


def read_extract(spark: SparkSession, path: str, table: str, encoding: str = "UTF-8") -> DataFrame:
    """One CSV extract with the columns and types of its raw table; headers may come in any case and order."""
    schema = spark.createDataFrame([], RAW_SCHEMAS[table]).schema
    names = {f.name: CODE_COLUMNS[table] if f.name == "ticker" else f.name for f in schema}
    if encoding.upper() == "UTF-8":
        raw = spark.read.option("header", "true").csv(path)
    else:
        raw = read_csv_encoded(spark, path, encoding, infer=False)
    found = conform_columns(raw, names)
    return found.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def ingest_csv_extracts(spark: SparkSession, scores_csv: str, dividends_csv: str, securities_csv: str, out_dir: str,
                        master_encoding: str = KOREAN_LEGACY_CHARSET) -> DataFrame:
    """Load the raw CSV extracts into clean tables under ``out_dir``, and list what they hold on each fund.

    Rows with malformed dates go to the quarantine tables beside them.
    """
    scores = cleaning.clean_fund_scores(read_extract(spark, scores_csv, "fund_scores"))
    dividends = cleaning.clean_dividends(read_extract(spark, dividends_csv, "dividends"))
    securities = cleaning.clean_securities(read_extract(spark, securities_csv, "securities", master_encoding))
    tables = {"fund_scores": scores.clean, "fund_scores_quarantine": scores.quarantine, "dividends": dividends.clean,
              "dividends_quarantine": dividends.quarantine, "securities": securities}
    stored = {name: spark.read.parquet(write_result(df, f"{out_dir}/{name}")) for name, df in tables.items()}
    rows = None
    for kind, name, date, sector in (("n_snapshots", "fund_scores", "as_of", None), ("n_payments", "dividends", "ex_date", None),
                                     ("n_listings", "securities", None, "sector")):
        part = stored[name].select(
            "ticker", F.lit(kind).alias("kind"), (F.col(date) if date else F.lit(None).cast("date")).alias("date"),
            (F.col(sector) if sector else F.lit(None).cast("string")).alias("sector"))
        rows = part if rows is None else rows.unionByName(part)
    count = lambda kind: F.count_if(F.col("kind") == kind).alias(kind)
    latest = lambda kind, name: F.max(F.when(F.col("kind") == kind, F.col("date"))).alias(name)
    return rows.where("ticker <> ''").groupBy("ticker").agg(
        count("n_snapshots"), count("n_payments"), count("n_listings"), latest("n_snapshots", "last_as_of"),
        latest("n_payments", "last_ex_date"), F.sort_array(F.collect_set("sector")).alias("sectors"))


def write_fund_scores(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write clean snapshots and quarantined raw rows under ``out_dir``."""
    t = FundTables(spark, tables_dir)
    return {
        "clean": write_result(t.scores, f"{out_dir}/fund_scores"),
        "quarantine": write_result(t.scores_cleaned.quarantine, f"{out_dir}/fund_scores_quarantine"),
    }


def write_dividends(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write clean payments and quarantined raw rows under ``out_dir``."""
    t = FundTables(spark, tables_dir)
    return {
        "clean": write_result(t.dividends, f"{out_dir}/dividends"),
        "quarantine": write_result(t.dividends_cleaned.quarantine, f"{out_dir}/dividends_quarantine"),
    }


def write_securities(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    return write_result(FundTables(spark, tables_dir).securities, f"{out_dir}/securities")


def write_positions(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    return write_result(holdings_ingest(spark, tables_dir), f"{out_dir}/positions")


FUND_SCORES_INGEST_SQL = with_views(CLEAN_SCORES) + "SELECT * FROM clean_scores"

DIVIDENDS_INGEST_SQL = with_views(CLEAN_DIVIDENDS) + "SELECT * FROM clean_dividends"

SECURITIES_INGEST_SQL = with_views(CLEAN_SECURITIES) + "SELECT * FROM clean_securities"

PRICES_INGEST_SQL = with_views(CLEAN_PRICES) + "SELECT * FROM clean_prices"

HOLDINGS_INGEST_SQL = f"""
SELECT portfolio_id, ticker, sum(value) AS value, CAST(count(*) AS INTEGER) AS n_lots
FROM (SELECT DISTINCT portfolio_id, {NORMALIZED_TICKER} AS ticker, value FROM holdings) lots
GROUP BY portfolio_id, ticker"""


def fund_scores_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw snapshot rows set aside because ``as_of`` is not a valid date."""
    return FundTables(spark, tables_dir).scores_cleaned.quarantine


def dividends_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dividend rows set aside because ``ex_date`` is not a valid date."""
    return FundTables(spark, tables_dir).dividends_cleaned.quarantine


FUND_SCORES_QUARANTINE_SQL = """
SELECT DISTINCT * FROM fund_scores
WHERE NOT coalesce(regexp_full_match(as_of, '[0-9]{8}')
                   AND strftime(try_strptime(as_of, '%Y%m%d'), '%Y%m%d') = as_of, false)"""

DIVIDENDS_QUARANTINE_SQL = """
SELECT * FROM dividends
WHERE NOT coalesce(regexp_full_match(ex_date, '[0-9]{8}')
                   AND strftime(try_strptime(ex_date, '%Y%m%d'), '%Y%m%d') = ex_date, false)"""


def ingest_price_loads(spark: SparkSession, loads_dir: str, out_dir: str, files_glob: str | None = None) -> str:
    """Incremental batch ingest of price load files.

    Runs the price stream with an available-now trigger: files already
    processed are recorded in ``out_dir/_progress``, so a rerun (or a run
    after a stop) merges only new loads and never applies one twice.  The
    current table is ``out_dir/prices``.
    """
    from fundspark.streaming.common import run_available
    from fundspark.streaming.jobs import start_prices_stream

    run_available(start_prices_stream(spark, loads_dir, out_dir, files_glob, with_returns=False))
    return f"{out_dir}/prices"
