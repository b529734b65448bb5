"""Tables published as a whole, and later loads of lots merged into positions.  All lots are made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundspark.sources.published import PublishedTable
from fundspark.streaming import holdings

SCHEMA = "portfolio_id long, ticker string, value double, loaded_at timestamp"
DAY = [None, *(datetime.datetime(2024, 1, d) for d in (1, 2, 3))]
LOADS = [
    [(1, "AAA", 5.0, DAY[0]), (1, "AAA", 5.0, DAY[0]), (2, "BBB", None, DAY[0]), (3, "CCC", 1.0, DAY[0])],
    [(1, " aaa", 5.0, DAY[1]), (1, "AAA", 7.0, DAY[1]), (4, "DDD", 0.0, DAY[1])],
    [(1, "AAA", 7.0, DAY[2]), (2, "BBB", None, DAY[2]), (2, "BBB", 2.0, DAY[2])],
]
WANT = {(1, "AAA", 12.0, 2, DAY[1]), (2, "BBB", 2.0, 2, DAY[2]), (3, "CCC", 1.0, 1, None), (4, "DDD", 0.0, 1, DAY[1])}


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("order", [*itertools.permutations(range(3)), (0, 1, 1, 2, 0)])
def test_loads_in_any_order_and_again(spark, scratch, order):
    table = holdings.lots_table(spark, scratch)
    for i in order:
        holdings.apply_lots(table, spark.createDataFrame(LOADS[i], SCHEMA))
    assert rows(holdings.current_positions(table.read())) == WANT


def test_later_files_continue_an_earlier_run(spark, scratch):
    def save(lots, name, columns=SCHEMA):
        names = [c.split()[0] for c in columns.split(", ")]
        types = [pa.int64(), pa.string(), pa.float64(), pa.timestamp("us", "UTC")]
        arrays = [pa.array([lot[i] for lot in lots], types[i]) for i in range(len(names))]
        os.makedirs(f"{scratch}/in", exist_ok=True)
        pq.write_table(pa.table(arrays, names), f"{scratch}/in/{name}.parquet")

    save(LOADS[1], "holdings_loads")
    save(LOADS[0], "holdings", "portfolio_id long, ticker string, value double")
    first = rows(holdings.holdings_stream_merge(spark, f"{scratch}/in", f"{scratch}/out"))
    assert (1, "AAA", 12.0, 2, DAY[1]) in first and (2, "BBB", None, 1, None) in first
    assert rows(holdings.holdings_stream_merge(spark, f"{scratch}/in", f"{scratch}/out")) == first
    save(LOADS[2], "holdings_loads-2")
    assert rows(holdings.holdings_stream_merge(spark, f"{scratch}/in", f"{scratch}/out")) == WANT


def test_updates_replace_whole_keys_and_are_joined_now_and_then(spark, scratch):
    table = PublishedTable(spark, f"{scratch}/t", "k", max_parts=3)
    assert table.read() is None
    want = {}
    for i in range(8):
        new = {(k, i * 10 + n) for k in (i % 3, 9) for n in range(2)}
        want = {k: v for k, v in want.items() if k not in (i % 3, 9)} | {k: {r for r in new if r[0] == k} for k, _ in new}
        table.update(spark.createDataFrame(sorted(new), "k long, v long"))
        assert rows(table.read()) == set().union(*want.values())
        assert len(table.parts()) <= 3


def test_a_stop_while_writing_leaves_the_last_version(spark, scratch):
    table = PublishedTable(spark, f"{scratch}/t", "k")
    table.update(spark.createDataFrame([(1, 1)], "k long, v long"))
    broken = spark.range(100).select(F.col("id").alias("k"), F.when(F.col("id") < 99, 1).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("v"))
    with pytest.raises(Exception, match="stopped"):
        table.update(broken)
    assert rows(table.read()) == {(1, 1)} and len(table.versions()) == 1


def test_a_first_load_is_stored_once(spark, scratch, monkeypatch):
    table = holdings.lots_table(spark, scratch)
    with monkeypatch.context() as m:
        m.setattr(holdings, "stored_for_block", None)  # no copy beside the table
        assert rows(holdings.apply_lots(table, spark.createDataFrame(LOADS[0], SCHEMA))) == set(LOADS[0])
    assert holdings.apply_lots(table, spark.createDataFrame([], SCHEMA)) is None and len(table.versions()) == 1


def test_positions_after_a_load_need_only_the_lots_it_touched(spark, scratch):
    """Also when the update joins the table's parts."""
    table = holdings.lots_table(spark, scratch)
    table.max_parts = 2
    for _ in range(4):
        for load in LOADS:
            touched = rows(holdings.apply_lots(table, spark.createDataFrame(load, SCHEMA)))
            assert touched == {r for r in rows(table.read()) if r[0] in {lot[0] for lot in load}}
    assert rows(holdings.current_positions(table.read())) == WANT


def test_lots_without_a_portfolio_and_empty_loads(spark, scratch):
    """Such lots make positions if they come with the first load; later ones change none."""
    def save(lots, name):
        df = spark.createDataFrame(lots, SCHEMA)
        (df.drop("loaded_at") if name == "holdings" else df).write.parquet(f"{scratch}/in/{name}.parquet")

    save([(None, "AAA", 1.0, None), (1, None, 2.0, None), (1, None, 2.0, None), (2, "BBB", 3.0, None)], "holdings")
    save([], "holdings_loads")
    want = {(None, "AAA", 1.0, 1, None), (1, None, 2.0, 1, None), (2, "BBB", 3.0, 1, None)}
    assert rows(holdings.holdings_stream_merge(spark, f"{scratch}/in", f"{scratch}/out")) == want
    save([(None, "AAA", 5.0, DAY[1]), (1, None, 4.0, DAY[1])], "holdings_loads-2")
    want = want - {(1, None, 2.0, 1, None)} | {(1, None, 6.0, 2, DAY[1])}
    assert rows(holdings.holdings_stream_merge(spark, f"{scratch}/in", f"{scratch}/out")) == want
