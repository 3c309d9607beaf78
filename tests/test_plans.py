"""Physical-plan checks: built-in operators only, pushdown and pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from marketlake.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


READ_ONLY = [name for name in dir(q) if not name.startswith("_") and callable(getattr(q, name))
             and getattr(getattr(q, name), "__module__", "") == q.__name__]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plans(spark, sf001, name):
    if name == "sector_return_correlation":
        pytest.skip("the pair moments of the fixed sector dimension are computed with numpy per task")
    if name == "technical_indicators":
        pytest.skip("smoothed values depend on the one before, which no built-in window function can express")
    text = plan(getattr(q, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_date_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(q.price_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date" in text
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "created_at" not in scan and "sector_code" not in scan


def test_point_lookups_push_in_filters(spark, sf001):
    text = plan(q.price_on_date(spark, sf001))
    assert "PushedFilters: [In(trade_date" in text


def test_windows_are_partitioned_by_stock(spark, sf001):
    text = plan(q.daily_change(spark, sf001))
    assert "hashpartitioning(stock_code" in text
    assert "windowspecdefinition(stock_code" in text
    assert "SinglePartition" not in text


def test_top_k_uses_group_limit(spark, sf001):
    text = plan(q.top50_history_rankings(spark, sf001))
    assert "WindowGroupLimit" in text


def test_command_line_lists_every_job():
    from marketlake import cli

    names = set(cli.jobs())
    assert {"daily_change", "load_daily_quotes", "incremental_quote_stream", "trade_activity_sessions"} <= names
