"""Stream sources, run helpers and an idempotent keyed upsert into Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundspark.session import stored_for_block
from fundspark.sources.tables import RAW_SCHEMAS

UPSERT_BUCKETS = 64


def read_loads(spark: SparkSession, source_dir: str, table: str, files_glob: str | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Stream the raw loads of ``table`` from ``source_dir`` with its declared schema.

    ``files_glob`` selects the loads of the table (``<table>*.parquet`` by
    default), each a file or a folder of part files; ``files_per_batch`` caps
    each micro-batch.
    """
    loads = files_glob or f"{table}*.parquet"
    if not set(loads) & set("*?[{"):
        loads = f"{{{loads}}}"  # a stream reads a single file only through a pattern
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{source_dir.rstrip('/')}/{loads}")


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def bucket_of(key: Sequence[str], buckets: int = UPSERT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stored_partitions(spark: SparkSession, table_path: str, values: Sequence) -> DataFrame:
    """The rows of a partitioned table that lie in the partitions ``values`` (None: the partition of null keys)."""
    wanted = F.col("_bucket").isin([v for v in values if v is not None])
    if None in values:
        wanted = wanted | F.col("_bucket").isNull()
    return spark.read.parquet(table_path).where(wanted)


def upsert(batch: DataFrame, table_path: str, key: Sequence[str],
           reduce: Callable[[DataFrame], DataFrame], buckets: int = UPSERT_BUCKETS,
           partition: Callable[[], Column] | None = None) -> None:
    """Merge ``batch`` into a Parquet table partitioned by a function of ``key``.

    The partition column is a hash bucket of ``key`` by default, or
    ``partition()`` (for example the month of a date key, so that a daily
    load rewrites one month, not the table).  ``batch`` must already carry
    normalized keys: the key picks the partition.

    Only the partitions the batch touches are read (their values prune the
    scan), merged with ``reduce`` (which must keep one row per key and be
    idempotent: merging a row twice changes nothing) and overwritten in place
    by dynamic partition overwrite.  The merged rows are stored first so the
    table is never read and overwritten by the same job; that copy is removed
    after the write.  A large partition is written by several tasks.  On a
    table format with atomic commits (Delta Lake, Iceberg) this is a
    ``MERGE INTO``.
    """
    spark = batch.sparkSession
    part = partition or (lambda: bucket_of(key, buckets))
    incoming = batch.withColumn("_bucket", part()).withColumn("_incoming", F.lit(1))
    if table_exists(spark, table_path):
        # One value per touched partition: months, id ranges or hash buckets of one batch.
        touched = [r._bucket for r in incoming.select("_bucket").distinct().collect()]
        current = stored_partitions(spark, table_path, touched).withColumn("_incoming", F.lit(0))
        combined = current.unionByName(incoming.select(*current.columns))
    else:
        combined = incoming
    # ``reduce`` sees ``_incoming`` (1 for the batch's rows) and returns the
    # table's columns without it.
    merged = reduce(combined.drop("_bucket")).withColumn("_bucket", part())
    with stored_for_block(merged, "upsert") as rows:
        (rows.hint("rebalance", F.col("_bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(table_path))


def read_table_state(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop("_bucket")
