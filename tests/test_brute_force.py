"""Feed loads agree with row-at-a-time versions written from the load rules."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.plans import loads
from marketlake.plans import queries as q
from tests import brute
from tests.conftest import assert_same, data_dir

LOAD_TIME = dt.datetime(2026, 5, 15)
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quote_rejects(spark, folder):
    root = data_dir(folder)
    assert_same(q.quote_rejects(spark, root).collect(), brute.quote_rejects(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_daily_quotes(spark, folder):
    root = data_dir(folder)
    assert_same(loads.load_daily_quotes(spark, root, LOAD_TIME).collect(), brute.merged_bars(root, LOAD_TIME))


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_institutional_flows(spark, folder):
    root = data_dir(folder)
    assert_same(loads.load_institutional_flows(spark, root).collect(), brute.flows(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_monthly_revenue(spark, folder):
    root = data_dir(folder)
    assert_same(loads.load_monthly_revenue(spark, root).collect(), brute.monthly_revenue(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sync_stock_industry(spark, folder):
    root = data_dir(folder)
    assert_same(loads.sync_stock_industry(spark, root).collect(), brute.synced_stocks(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_quarterly_filings(spark, folder):
    root = data_dir(folder)
    assert_same(loads.load_quarterly_filings(spark, root).collect(), brute.quarterly(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_quarterly_statements(spark, folder):
    root = data_dir(folder)
    assert_same(loads.backfill_quarterly_statements(spark, root).collect(), brute.statements(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_index_bars(spark, folder):
    root = data_dir(folder)
    assert_same(loads.load_index_bars(spark, root).collect(), brute.index_bars(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_new_stocks(spark, folder):
    root = data_dir(folder)
    assert_same(loads.register_new_stocks(spark, root).collect(), brute.new_stocks(root))
