"""Studies that join prices with reports and the index, and the growing stock master."""

from __future__ import annotations

import os
from statistics import correlation, linear_regression

import pytest

from marketlake.operators import prices
from marketlake.plans import loads, queries as q
from marketlake.sources import index_bars as idx
from marketlake.tables import read_table
from tests.conftest import assert_same


def test_price_reaction_counts_bars_after_the_report(spark):
    bars = spark.sql("select 'A' stock_code, date_add(date'2024-01-01', d) trade_date, cast(c as decimal(10,2)) close "
                     "from values (0, 10), (1, 0), (3, 11), (4, 12) as t(d, c)")
    reports = spark.sql("select 'A' stock_code, d report_date, n from values (date'2023-12-31', 1), (date'2024-01-02', 2), "
                        "(date'2024-01-04', 3), (null, 4) as t(d, n)")
    found = {r.n: (r.base_close, r.after_close, r.reaction_pct) for r in prices.price_reaction(bars, reports, 2).collect()}
    assert {n: tuple(x and float(x) for x in row) for n, row in found.items()} == {2: (10, 12, 20), 3: (11, None, None)}


def test_beta_matches_the_textbook(spark, sf01):
    pairs = {}
    for r in q.stock_vs_index_change(spark, sf01).where("change_percent is not null and index_change_pct is not null").collect():
        pairs.setdefault(r.stock_code, []).append((float(r.index_change_pct), float(r.change_percent)))
    expected = [(s, len(p), linear_regression(*zip(*p)).slope, correlation(*zip(*p))) for s, p in pairs.items() if len(p) > 1]
    assert_same(q.stock_market_beta(spark, sf01).collect(), expected)


def test_beta_of_constant_changes_is_null(spark):
    paired = spark.sql("select s stock_code, x index_change_pct, y change_percent from values ('A', 1.1, 2.0), ('A', 1.1, 3.0), "
                       "('B', 1.0, 2.0), ('B', 2.0, 2.0), ('C', 1.0, 1.0), ('D', 1.0, null), ('D', 2.0, 1.0) as t(s, x, y)")
    found = {r.stock_code: (r.days, r.beta, r.correlation) for r in idx.stock_market_beta(paired).collect()}
    assert found == {"A": (2, None, None), "B": (2, 0.0, None)}


def test_stock_master_grows_once(spark, sf01, tmp_path):
    kept = os.path.join(tmp_path, "master")
    first = loads.refresh_stock_master(spark, sf01, table_path=kept)
    new = loads.register_new_stocks(spark, sf01)
    assert {r[0] for r in first.where("is_new").select("stock_code").collect()} == {r[0] for r in new.select("stock_code").collect()} != set()
    assert first.count() == read_table(spark, sf01, "listed_stocks").count() + new.count()
    again = loads.refresh_stock_master(spark, sf01, table_path=kept)
    assert again.where("is_new or industry_changed").count() == 0
    assert_same(again.drop("is_new", "industry_changed").collect(), first.drop("is_new", "industry_changed").collect())
