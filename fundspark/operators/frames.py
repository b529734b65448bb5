"""Small frame utilities for raw extracts: column names, stacking, previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name (extracts arrive with mixed-case headers)."""
    return df.toDF(*[c.lower() for c in df.columns])


def conform_columns(df: DataFrame, mapping: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Keep the wanted columns under shared names.

    ``mapping`` maps each output name to the source column, or to a list of
    accepted source names (the first present wins), so an extract that names
    its fund code differently still conforms.  A missing column is an error.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for out, sources in mapping.items():
        names = [sources] if isinstance(sources, str) else list(sources)
        found = next((present[n.lower()] for n in names if n.lower() in present), None)
        if found is None:
            raise ValueError(f"none of {names} is a column of the frame")
        cols.append(F.col(f"`{found}`").alias(out))
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing (null or NaN) value in ``cols`` (all columns by default)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def stack_series(frames: Mapping[str, DataFrame], key: str = "ticker") -> DataFrame:
    """Tag each per-ticker frame with its ticker and append them by column name.

    For many series, prefer one partition-discovering read of a folder laid
    out as ``<key>=<value>/``; this is for a handful of frames in hand.
    """
    tagged = [df.withColumn(key, F.lit(name)) for name, df in frames.items()]
    if not tagged:
        raise ValueError("no frames to stack")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-n, not a sort)."""
    return df.orderBy(*order).limit(n)


def final_score(*cols: Column | str) -> Column:
    """Row-wise maximum that skips missing values (null only when all are)."""
    return F.greatest(*[F.col(c) if isinstance(c, str) else c for c in cols])
