"""Every query with reference SQL agrees with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketlake.operators import audits, calendar, movers, prices, research, sectors, trades
from marketlake.plans import loads
from marketlake.plans import queries as q
from marketlake.sources import quotes
from marketlake.streaming import trade_stream
from tests.conftest import assert_same, data_dir, duck

# (job, reference SQL, result is ordered)
CASES = {
    "daily_change": (q.daily_change, prices.DAILY_CHANGE_SQL, False),
    "latest_price": (q.latest_price, prices.LATEST_PRICE_SQL, False),
    "price_on_date": (q.price_on_date, prices.PRICE_ON_DATE_SQL, False),
    "price_range": (q.price_range, prices.PRICE_RANGE_SQL, True),
    "price_asof": (q.price_asof, prices.PRICE_ASOF_SQL, False),
    "period_return": (q.period_return, prices.PERIOD_RETURN_SQL, False),
    "volatility": (q.volatility, prices.VOLATILITY_SQL, False),
    "volume_stats": (q.volume_stats, prices.VOLUME_STATS_SQL, False),
    "market_summary": (q.market_summary, prices.MARKET_SUMMARY_SQL, False),
    "list_stocks": (q.list_stocks, prices.LIST_STOCKS_SQL, True),
    "stock_lookup": (q.stock_lookup, prices.STOCK_LOOKUP_SQL, False),
    "top_gainers": (q.top_gainers, prices.TOP_GAINERS_SQL, True),
    "top_losers": (q.top_losers, prices.TOP_LOSERS_SQL, True),
    "recent_transactions": (q.recent_transactions, prices.RECENT_TRANSACTIONS_SQL, True),
    "daily_with_basic": (q.daily_with_basic, prices.DAILY_WITH_BASIC_SQL, False),
    "moving_averages": (q.moving_averages, prices.MOVING_AVERAGES_SQL, False),
    "rolling_volatility": (q.rolling_volatility, prices.ROLLING_VOLATILITY_SQL, False),
    "stock_monthly_bars": (q.stock_monthly_bars, prices.STOCK_MONTHLY_BARS_SQL, False),
    "volume_leaders": (q.volume_leaders, prices.VOLUME_LEADERS_SQL, False),
    "bar_consistency_audit": (q.bar_consistency_audit, prices.BAR_CONSISTENCY_AUDIT_SQL, False),
    "stock_gap_audit": (q.stock_gap_audit, prices.STOCK_GAP_AUDIT_SQL, False),
    "top50_history": (q.top50_history_rankings, movers.TOP50_HISTORY_SQL, False),
    "publish_daily_top50": (loads.publish_daily_top50, movers.PUBLISH_DAILY_TOP50_SQL, False),
    "gap_dates": (q.gap_dates, calendar.GAP_DATES_SQL, True),
    "prev_trading_day": (q.prev_trading_day, calendar.PREV_TRADING_DAY_SQL, False),
    "resolve_trade_date": (q.resolve_trade_date, calendar.RESOLVE_TRADE_DATE_SQL, False),
    "pending_load_dates": (q.pending_load_dates, calendar.PENDING_LOAD_DATES_SQL, True),
    "industry_sector_map": (q.industry_sector_map, sectors.INDUSTRY_SECTOR_MAP_SQL, False),
    "industry_mapping_audit": (q.industry_mapping_audit, sectors.INDUSTRY_MAPPING_AUDIT_SQL, False),
    "distinct_industries": (q.distinct_industries, sectors.DISTINCT_INDUSTRIES_SQL, True),
    "daily_sector_bars": (loads.daily_sector_bars, sectors.DAILY_SECTOR_BARS_SQL, False),
    "rebuild_sector_history": (loads.rebuild_sector_history, sectors.REBUILD_SECTOR_HISTORY_SQL, False),
    "sector_daily": (q.sector_daily, sectors.SECTOR_DAILY_SQL, False),
    "sector_relative_strength": (q.sector_relative_strength, sectors.SECTOR_RELATIVE_STRENGTH_SQL, False),
    "sector_momentum_rank": (q.sector_momentum_rank, sectors.SECTOR_MOMENTUM_RANK_SQL, False),
    "sector_return_correlation": (q.sector_return_correlation, sectors.SECTOR_RETURN_CORRELATION_SQL, False),
    "sector_vwap_preview": (q.sector_vwap_preview, sectors.SECTOR_VWAP_PREVIEW_SQL, True),
    "trade_daily_bars": (q.trade_daily_bars, trades.TRADE_DAILY_BARS_SQL, False),
    "trade_side_imbalance": (q.trade_side_imbalance, trades.TRADE_SIDE_IMBALANCE_SQL, False),
    "trade_bar_reconciliation": (q.trade_bar_reconciliation, trades.TRADE_BAR_RECONCILIATION_SQL, False),
    "trade_activity_sessions": (trade_stream.trade_activity_sessions, trades.TRADE_ACTIVITY_SESSIONS_SQL, False),
    "intraday_minute_bars_stream": (trade_stream.intraday_minute_bars_stream, trades.INTRADAY_MINUTE_BARS_SQL, False),
    "momentum_backtest": (q.momentum_backtest, research.MOMENTUM_BACKTEST_SQL, False),
    "constraint_violations": (q.constraint_violations, audits.CONSTRAINT_VIOLATIONS_SQL, False),
    "fetch_status": (q.fetch_status, audits.FETCH_STATUS_SQL, False),
    "landing_summary": (q.landing_summary, quotes.LANDING_SUMMARY_SQL, False),
}

STREAMING = {"trade_activity_sessions", "intraday_minute_bars_stream"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    if folder == "odd" and name in STREAMING:
        pytest.skip("streaming jobs are compared on one folder")
    job, sql, ordered = CASES[name]
    root = data_dir(folder)
    actual = job(spark, root).collect()
    expected = duck(root).execute(sql).fetchall()
    assert_same(actual, expected, ordered=ordered)
