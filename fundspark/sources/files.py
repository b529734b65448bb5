"""CSV sources (including legacy Korean encodings) and result sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Microsoft's Korean code page.  The JVM's plain "cp949" is IBM's variant and
# corrupts extended Hangul, so the Windows name is used.
KOREAN_LEGACY_CHARSET = "x-windows-949"


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a UTF-8 CSV with a header.

    With a schema, header names are matched case-insensitively and columns
    are cast by name; without one, types are inferred (exploration only).
    Column names are lower-cased either way.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
        return df.toDF(*[c.lower() for c in df.columns])
    df = reader.option("inferSchema", "false").csv(path)
    df = df.toDF(*[c.lower() for c in df.columns])
    fields = spark.createDataFrame([], schema).schema.fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def read_csv_encoded(spark: SparkSession, path: str, encoding: str = KOREAN_LEGACY_CHARSET,
                     schema: str | None = None, infer: bool = True) -> DataFrame:
    """Read a CSV in a legacy encoding such as the Korean security master.

    Spark 4 only accepts a short list of charsets unless
    ``spark.sql.legacy.javaCharsets`` is on; it is a run-time setting, so it
    is switched on here for the read.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.option("header", "true").option("encoding", encoding)
    df = reader.option("inferSchema", "true" if schema is None and infer else "false").csv(path)
    df = df.toDF(*[c.lower() for c in df.columns])
    if schema is None:
        return df
    fields = spark.createDataFrame([], schema).schema.fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def write_result(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 mode: str = "overwrite") -> str:
    """Write a result table.  Overwrite makes a rerun after a stop idempotent."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path
