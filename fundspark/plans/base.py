"""Shared access to the cleaned tables of one folder of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundspark.operators import cleaning
from fundspark.operators.decay import decayed_fund_metrics
from fundspark.operators.segments import fund_level_rows
from fundspark.session import materialize
from fundspark.sources.tables import read_table


class FundTables:
    """Lazily built clean views over ``tables_dir``.

    Nothing is computed until a job runs an action.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def scores_cleaned(self) -> cleaning.Cleaned:
        return cleaning.clean_fund_scores(self.raw("fund_scores"))

    @property
    def scores(self) -> DataFrame:
        return self.scores_cleaned.clean

    @cached_property
    def dividends_cleaned(self) -> cleaning.Cleaned:
        return cleaning.clean_dividends(self.raw("dividends"))

    @property
    def dividends(self) -> DataFrame:
        return self.dividends_cleaned.clean

    @cached_property
    def securities(self) -> DataFrame:
        return cleaning.clean_securities(self.raw("securities"))

    @cached_property
    def prices(self) -> DataFrame:
        return cleaning.clean_prices(self.raw("prices"))

    @cached_property
    def positions(self) -> DataFrame:
        return cleaning.clean_holdings(self.raw("holdings"))

    @cached_property
    def decayed(self) -> DataFrame:
        return decayed_fund_metrics(self.scores)

    @cached_property
    def fund_rows(self) -> DataFrame:
        """One row per (paying fund, security row) with its decayed metrics,
        ratio and payment count.  Small (funds, not payments) and read by
        several passes (means, quantile, flags, ranks), so it is written once
        to the checkpoint folder instead of being recomputed from the scans."""
        return materialize(fund_level_rows(self.decayed, self.dividends, self.securities))
