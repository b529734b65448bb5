"""Run one job and write its result.

    python -m fundspark plans.funds:fund_recommendations <tables_dir> <out_path> [--format parquet]
        [--param name=value ...]

The job is named as ``<module under fundspark>:<function>``; every job takes
``(spark, tables_dir, **params)`` and returns a DataFrame, which is written
with overwrite (so a rerun after a stop leaves one copy); the intermediate
tables the job stored under ``spark.checkpoint.dir`` are then removed.  Parameter values
are parsed as JSON when possible (``--param k=5``, ``--param tickers='["SPY"]'``).
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import SparkSession

from fundspark.session import job_tables
from fundspark.sources.files import write_result


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fundspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module:function under fundspark, e.g. plans.funds:fund_recommendations")
    parser.add_argument("tables_dir")
    parser.add_argument("out_path")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.split(":")
    job = getattr(importlib.import_module(f"fundspark.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"fundspark {func_name}").getOrCreate()
    with job_tables(spark):
        df = job(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
        write_result(df, args.out_path, fmt=args.format)


if __name__ == "__main__":
    main()
