"""Streaming jobs: price upserts with corrected returns, dividend dedup,
decayed fund metrics, latest model replies and headline rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.functions.text import normalize_ticker
from fundspark.operators import cleaning, context, timeseries as ts
from fundspark.operators.briefs import latest_replies
from fundspark.operators.cleaning import SCORE_METRICS, nan_to_null
from fundspark.operators.decay import DEFAULT_RATE, daily_sums, means_of_sums
from fundspark.functions.dates import parse_compact_date
from fundspark.session import stored_for_block, work_path
from fundspark.plans.ingest import PRICES_INGEST_SQL
from fundspark.streaming.common import read_loads, read_table_state, run_available, table_exists, upsert



# --- prices -----------------------------------------------------------------

def _merge_bars(df: DataFrame) -> DataFrame:
    return cleaning.latest_bars(df)


def trade_month() -> Column:
    return F.date_format("trade_date", "yyyy-MM")


def price_batch_writer(prices_path: str, returns_path: str | None = None):
    """foreachBatch function: upsert bars, then update the touched returns.

    Both tables are partitioned by trade month, so a day's load rewrites
    that month and late rows rewrite only the months they fall in.  Returns
    are recomputed only from each touched ticker's first changed date on
    (see :func:`changed_returns`), never over a ticker's whole history, and
    only the months that hold a changed return are rewritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Keys are normalized before they choose a partition.
        bars = batch.withColumn("ticker", normalize_ticker("ticker"))
        upsert(bars, prices_path, ["ticker", "trade_date"], _merge_bars, partition=trade_month)
        if returns_path is None:
            return
        starts = bars.groupBy("ticker").agg(F.min("trade_date").alias("_from"))
        with stored_for_block(starts, "touched-tickers") as touched:
            if touched.isEmpty():
                return
            rets = changed_returns(batch.sparkSession, prices_path, returns_path, touched)
            with stored_for_block(rets, "changed-returns") as changed:
                upsert(changed, returns_path, ["ticker", "trade_date"], _keep_new_returns, partition=trade_month)

    return write


# Months searched first for the stored row just before a ticker's first
# changed date; tickers with a longer gap fall back to the whole table.
SEED_LOOKBACK_MONTHS = 1


def _month_start(day: dt.date, months_back: int = 0) -> str:
    index = day.year * 12 + day.month - 1 - months_back
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def changed_returns(spark: SparkSession, prices_path: str, returns_path: str, starts: DataFrame,
                    lookback_months: int = SEED_LOOKBACK_MONTHS) -> DataFrame:
    """Returns of the touched tickers that differ from the stored ones.

    ``starts`` holds one row per touched ticker with ``_from``, its earliest
    bar in the batch.  A bar changed at date d changes the return at d and,
    through the carried price, later ones, never earlier ones.  So each
    touched ticker's bars from ``_from`` on are recomputed, seeded with the
    last stored return row before ``_from`` (whose ``adj_close`` is the
    carried price).  Seeds are searched in the months just before the
    earliest ``_from`` (pruned by the month partition) and, only for tickers
    without one there, in the rest of the table.  Without a stored table yet,
    the touched tickers' whole series are computed.
    """
    # ``starts`` (one row per touched ticker) is a stored table: the planner
    # knows its size and broadcasts it only under the broadcast threshold.
    prices = spark.read.parquet(prices_path)
    if not table_exists(spark, returns_path):
        bars = prices.join(starts.select("ticker"), "ticker")
        return ts.daily_returns(bars)
    first_day = starts.agg(F.min("_from")).first()[0]
    tail = (
        prices.where(F.col("_bucket") >= F.lit(_month_start(first_day)))
        .join(starts, "ticker").where(F.col("trade_date") >= F.col("_from"))
        .select("ticker", "trade_date", "adj_close")
    )
    stored = spark.read.parquet(returns_path)

    def last_before(rows: DataFrame) -> DataFrame:
        best = rows.join(starts, "ticker").where(F.col("trade_date") < F.col("_from")).groupBy("ticker").agg(
            F.max(F.struct("trade_date", "adj_close")).alias("_s")
        )
        return best.select("ticker", "_s.trade_date", "_s.adj_close")

    near = last_before(stored.where(F.col("_bucket") >= F.lit(_month_start(first_day, lookback_months))))
    seeds = near.join(starts, "ticker", "right").select("ticker", "trade_date", "adj_close")
    with_seed = seeds.where(F.col("trade_date").isNotNull())
    if not seeds.where(F.col("trade_date").isNull()).isEmpty():
        missing = seeds.where(F.col("trade_date").isNull()).select("ticker")
        far = last_before(stored.join(missing, "ticker", "left_semi"))
        with_seed = with_seed.unionByName(far)
    series = ts.daily_returns(with_seed.unionByName(tail))
    # The seed rows only carry the price in.  Of the rest, a late bar changes its own return, the next one and
    # carried prices; equal rows stay as stored, so the months that hold only such rows are not rewritten.
    fresh = series.join(starts, "ticker").where(F.col("trade_date") >= F.col("_from")).drop("_from")
    same = stored.where(F.col("_bucket") >= F.lit(_month_start(first_day)))
    equal = F.expr("n.ticker = s.ticker AND n.trade_date = s.trade_date AND n.adj_close <=> s.adj_close AND n.ret <=> s.ret")
    return fresh.alias("n").join(same.alias("s"), equal, "left_anti")


def _keep_new_returns(df: DataFrame) -> DataFrame:
    # The recomputed (incoming) rows replace the stored ones of their days.
    best = df.groupBy("ticker", "trade_date").agg(F.max(F.struct("_incoming", "adj_close", "ret")).alias("b"))
    return best.select("ticker", "trade_date", "b.adj_close", "b.ret")


def start_prices_stream(spark: SparkSession, source_dir: str, out_dir: str, files_glob: str | None = None,
                        with_returns: bool = True, available_now: bool = True, files_per_batch: int | None = None):
    """Merge arriving price loads into ``out_dir/prices`` (and returns into
    ``out_dir/returns``).  Progress is kept in ``out_dir/_progress``."""
    loads = read_loads(spark, source_dir, "prices", files_glob, files_per_batch)
    writer = price_batch_writer(f"{out_dir}/prices", f"{out_dir}/returns" if with_returns else None)
    stream = loads.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out_dir}/_progress")
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def prices_stream_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream every price load of ``tables_dir`` into the current price table."""
    out = out_dir or work_path(spark, "prices-stream")
    run_available(start_prices_stream(spark, tables_dir, out, "prices.parquet", with_returns=False))
    return read_table_state(spark, f"{out}/prices").select("ticker", "trade_date", "adj_close", "loaded_at")


def price_returns_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream price loads and keep every ticker's daily returns corrected."""
    out = out_dir or work_path(spark, "returns-stream")
    run_available(start_prices_stream(spark, tables_dir, out, "prices.parquet", with_returns=True))
    return read_table_state(spark, f"{out}/returns").select("ticker", "trade_date", "adj_close", "ret")


# --- dividends --------------------------------------------------------------

def dividend_batch_writer(out_dir: str):
    """foreachBatch function: quarantine bad ex-dates, append first-seen payments.

    Kept payments are partitioned by ex-date month, then by batch.  A
    payment loaded again carries the same ex-date, so a batch looks for
    earlier copies only in the months its own payments fall in, not in every
    payment kept so far.  A payment already kept by an earlier batch is
    dropped (ids grow in load order, so the first arrival holds the smallest
    id).  Each batch overwrites only its own partitions, so a replayed batch
    rewrites the same rows.
    """
    clean_path, quarantine_path = f"{out_dir}/dividends", f"{out_dir}/dividends_quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = cleaning.typed_dividends(batch)
        firsts = cleaning.dedupe_payments(typed.clean).withColumn("ex_month", F.date_format("ex_date", "yyyy-MM"))
        keys = ["ticker", "ex_date", "amount", "pay_freq"]
        with stored_for_block(firsts, "dividend-batch") as fresh:
            kept = fresh
            if table_exists(spark, clean_path):
                # The months of one batch: a short list that prunes the scan.
                months = [r.ex_month for r in fresh.select("ex_month").distinct().collect()]
                seen = (spark.read.parquet(clean_path)
                        .where(F.col("ex_month").isin(months) & (F.col("batch") != batch_id)).select(*keys))
                on = [fresh[k].eqNullSafe(seen[k]) for k in keys]
                kept = fresh.join(seen, on, "left_anti")
            (kept.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("ex_month", "batch").parquet(clean_path))
        typed.quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    return write


def dividends_stream_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream dividend loads, keeping each real payment once."""
    out = out_dir or work_path(spark, "dividends-stream")
    q = (read_loads(spark, tables_dir, "dividends", "dividends.parquet").writeStream
         .foreachBatch(dividend_batch_writer(out)).option("checkpointLocation", f"{out}/_progress")
         .trigger(availableNow=True).start())
    run_available(q)
    return spark.read.parquet(f"{out}/dividends").select(*cleaning.DIVIDEND_COLUMNS)


# --- decayed fund metrics ---------------------------------------------------

def start_decayed_stream(spark: SparkSession, source_dir: str, out_dir: str, files_glob: str | None = None,
                         rate: float = DEFAULT_RATE):
    """Two queries over the snapshot loads: quarantine of malformed rows
    (append) and the per-fund decayed means (stateful aggregation, complete
    output written to ``out_dir/decayed`` each trigger)."""
    loads = read_loads(spark, source_dir, "fund_scores", files_glob)
    parsed = loads.withColumn("_as_of", parse_compact_date("as_of"))
    bad = parsed.where(F.col("_as_of").isNull()).drop("_as_of")
    quarantine = (bad.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_progress_quarantine")
                  .trigger(availableNow=True).start(f"{out_dir}/fund_scores_quarantine"))
    clean = parsed.where(F.col("_as_of").isNotNull()).select(
        normalize_ticker("ticker").alias("ticker"), F.col("_as_of").alias("as_of"), *[nan_to_null(c) for c in SCORE_METRICS]
    ).dropDuplicates()
    # Weights are applied on output, from the fund's latest date, so none can overflow.
    state = daily_sums(clean)

    def write(batch: DataFrame, batch_id: int) -> None:
        means_of_sums(batch, rate).write.mode("overwrite").parquet(f"{out_dir}/decayed")

    metrics = (state.writeStream.outputMode("complete").foreachBatch(write)
               .option("checkpointLocation", f"{out_dir}/_progress_decayed").trigger(availableNow=True).start())
    return quarantine, metrics


def fund_scores_stream_decayed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream snapshot loads and keep every fund's decayed metrics current."""
    out = out_dir or work_path(spark, "decayed-stream")
    for q in start_decayed_stream(spark, tables_dir, out, "fund_scores.parquet"):
        run_available(q)
    return spark.read.parquet(f"{out}/decayed")


# --- model replies ----------------------------------------------------------

def _latest_reply_rows(df: DataFrame) -> DataFrame:
    best = df.groupBy("request_id").agg(F.max(F.struct("attempt", "received_at", "body")).alias("b"))
    return best.select("request_id", "b.attempt", "b.received_at", "b.body")


# Request ids per partition of the reply table.
REQUEST_RANGE = 100_000


def request_range() -> Column:
    """Range of the request id: replies to new requests land in the newest
    ranges, so a batch rewrites those, not the whole table (any id still
    maps to one partition, so the upsert stays exact for any id order)."""
    return F.floor(F.col("request_id") / F.lit(REQUEST_RANGE)).cast("long")


def reply_batch_writer(replies_path: str):
    """foreachBatch function: keep each request's highest attempt in ``replies_path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, replies_path, ["request_id"], _latest_reply_rows, partition=request_range)

    return write


def responses_stream_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream replies, keeping each request's highest attempt, and extract its text."""
    out = out_dir or work_path(spark, "responses-stream")
    write = reply_batch_writer(f"{out}/replies")
    q = (read_loads(spark, tables_dir, "model_responses", "model_responses.parquet").writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{out}/_progress").trigger(availableNow=True).start())
    run_available(q)
    return latest_replies(read_table_state(spark, f"{out}/replies"))


# --- headlines --------------------------------------------------------------

def headlines_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, lang: str = "en") -> DataFrame:
    """Stream news payloads and append their English headline rows."""
    out = out_dir or work_path(spark, "headlines-stream")
    rows = context.flatten_headlines(read_loads(spark, tables_dir, "news_payloads", "news_payloads.parquet"), lang)
    q = (rows.select("payload_id", "position", "title", "source").writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/_progress").trigger(availableNow=True).start(f"{out}/headlines"))
    run_available(q)
    return spark.read.parquet(f"{out}/headlines")


# The final table equals the batch merge restricted to these columns.
PRICES_STREAM_UPSERT_SQL = "SELECT ticker, trade_date, adj_close, loaded_at FROM (" + PRICES_INGEST_SQL + ") p"
