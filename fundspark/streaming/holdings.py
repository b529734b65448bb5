"""Later loads of portfolio lots, merged into the current positions as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.functions.text import normalize_ticker
from fundspark.plans.sql_views import NORMALIZED_TICKER
from fundspark.session import stored_for_block, work_path
from fundspark.sources.published import PublishedTable
from fundspark.sources.tables import read_table
from fundspark.streaming.common import read_loads, run_available

LOT = ["portfolio_id", "ticker", "value"]


def distinct_lots(lots: DataFrame) -> DataFrame:
    """Lots equal in portfolio, ticker and value once, with their earliest ``loaded_at``; null (the first load) is earliest."""
    arrived = F.when(F.count("loaded_at") == F.count(F.lit(1)), F.min("loaded_at"))
    return lots.groupBy(*LOT).agg(arrived.alias("loaded_at"))


def lots_table(spark: SparkSession, out_dir: str) -> PublishedTable:
    return PublishedTable(spark, f"{out_dir}/lots", "portfolio_id")


def apply_lots(table: PublishedTable, lots: DataFrame) -> DataFrame | None:
    """Merge lots with ``loaded_at`` into the table: only the portfolios they touch are read further and written.

    Merging is a union of sets, so loads may come in any order and more than once.  Returns all current lots of the
    touched portfolios, or None if there are no lots to merge.
    """
    if lots.isEmpty():
        return None
    fresh = distinct_lots(lots.select("portfolio_id", normalize_ticker("ticker").alias("ticker"), "value", "loaded_at"))
    stored = table.read()
    if stored is None:
        return table.update(fresh)
    with stored_for_block(fresh, "lots") as batch:
        touched = stored.join(batch.select("portfolio_id").distinct(), "portfolio_id", "left_semi")
        return table.update(distinct_lots(touched.unionByName(batch)))


def current_positions(lots: DataFrame) -> DataFrame:
    """Value, lots and last gain of every position; the sums are combined in every task before the shuffle."""
    return lots.groupBy("portfolio_id", "ticker").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).cast("int").alias("n_lots"), F.max("loaded_at").alias("updated_at"))


def start_holdings_stream(spark: SparkSession, source_dir: str, out_dir: str, files_glob: str | None = None,
                          files_per_batch: int | None = None):
    """Merge the arriving ``holdings_loads`` files, each of them whole, into the lots and positions under ``out_dir``."""
    table = lots_table(spark, out_dir)
    positions = PublishedTable(spark, f"{out_dir}/positions", "portfolio_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = apply_lots(table, batch)
        if touched is not None:  # later lots without a portfolio change no position
            positions.update(current_positions(touched.where("portfolio_id IS NOT NULL")))

    return (read_loads(spark, source_dir, "holdings_loads", files_glob, files_per_batch).writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out_dir}/_progress").trigger(availableNow=True).start())


def holdings_stream_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current positions after the first load (``holdings``) and all later ones (``holdings_loads*.parquet``).

    ``value`` and ``n_lots`` cover the distinct lots of all loads.  ``updated_at`` tells when a position last gained a
    lot, and is null if all its lots came with the first load.  With an ``out_dir`` from an earlier run, only files
    that have arrived since are merged.
    """
    out = out_dir or work_path(spark, "holdings-stream")
    table, positions = lots_table(spark, out), PublishedTable(spark, f"{out}/positions", "portfolio_id")
    if not positions.versions():
        apply_lots(table, read_table(spark, tables_dir, "holdings").withColumn("loaded_at", F.lit(None).cast("timestamp")))
        lots = table.read()
        if lots is not None:
            positions.update(current_positions(lots))
    run_available(start_holdings_stream(spark, tables_dir, out))
    merged = positions.read()
    if merged is None:  # neither load has a row
        merged = current_positions(spark.createDataFrame([], "portfolio_id long, ticker string, value double, loaded_at timestamp"))
    return merged.select("portfolio_id", "ticker", "value", "n_lots", "updated_at")


HOLDINGS_STREAM_MERGE_SQL = f"""
SELECT portfolio_id, ticker, sum(value) AS value, CAST(count(*) AS INTEGER) AS n_lots, max(arrived) AS updated_at
FROM (SELECT portfolio_id, ticker, value, CASE WHEN count(loaded_at) = count(*) THEN min(loaded_at) END AS arrived
      FROM (SELECT portfolio_id, {NORMALIZED_TICKER} AS ticker, value, NULL AS loaded_at FROM holdings
            UNION ALL SELECT portfolio_id, {NORMALIZED_TICKER}, value, loaded_at FROM holdings_loads) l
      GROUP BY ALL) lots
GROUP BY portfolio_id, ticker"""
