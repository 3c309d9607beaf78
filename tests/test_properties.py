"""Properties of the loads and rankings over the test tables."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from marketlake.operators import movers, prices
from marketlake.plans.loads import BAR_COLUMNS, merge_quotes
from marketlake.tables import read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_day_by_day_load_equals_bulk_load(spark, folder):
    root = data_dir(folder)
    payloads = read_table(spark, root, "daily_payloads")
    bars = read_table(spark, root, "price_bars")
    bulk = merge_quotes(bars, payloads).select(*BAR_COLUMNS)
    days = sorted(r.trade_date for r in payloads.select("trade_date").distinct().collect())
    step = bars
    for i in range(0, len(days), 20):
        chunk = days[i:i + 20]
        step = merge_quotes(step, payloads.where(F.col("trade_date").isin(chunk))).select(*BAR_COLUMNS)
        step = spark.createDataFrame(step.collect(), step.schema)
    assert sorted(step.collect()) == sorted(bulk.collect())
    keys = bulk.groupBy("stock_code", "trade_date").count().where("count > 1").count()
    assert keys == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_ranks_are_contiguous(spark, folder):
    root = data_dir(folder)
    ranked = movers.top50_history(read_table(spark, root, "price_bars"), read_table(spark, root, "listed_stocks"))
    groups = collections.defaultdict(list)
    for r in ranked.select("trade_date", "category", "rank").collect():
        groups[(r.trade_date, r.category)].append(r.rank)
    assert groups
    for ranks in groups.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 50


def test_results_do_not_depend_on_shuffle_width(spark, sf01):
    bars = read_table(spark, sf01, "price_bars")
    stocks = read_table(spark, sf01, "listed_stocks")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for width in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append((
                sorted(prices.daily_change(bars).collect()),
                sorted(movers.top50_history(bars, stocks).collect()),
                sorted(prices.latest_price(bars).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
