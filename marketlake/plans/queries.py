"""Read-only query jobs over a warehouse root.

Each function takes ``(spark, root, **params)``: it reads the landed and
stored tables under ``root`` with their declared schemas, applies the
operators and returns the result DataFrame without collecting it.  Defaults
are the parameters the jobs are normally run with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import audits, calendar, indicators, movers, point_in_time, prices, profit, research, sectors, trades
from marketlake.plans import loads
from marketlake.plans.store import new_run_dir, write_table
from marketlake.sources import index_bars as idx
from marketlake.sources import quarterly, quotes, statements
from marketlake.tables import read_table

AS_OF = "2026-03-31"
FEED_AS_OF = "2026-05-15"


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars")


def _stocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listed_stocks")


def _sectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sector_codes")


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_trades")


# ---- prices -------------------------------------------------------------

def daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of every bar's close against the stock's previous valid close."""
    return prices.daily_change(_bars(spark, root))


def latest_price(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's most recent stored bar."""
    return prices.latest_price(_bars(spark, root))


def price_on_date(spark: SparkSession, root: str, dates=("2026-03-31", "2025-06-30", "2024-02-29")) -> DataFrame:
    """Stored bars of every stock on each requested date."""
    return prices.price_on_date(_bars(spark, root), dates)


def price_range(spark: SparkSession, root: str, start_date="2026-03-02", end_date=AS_OF) -> DataFrame:
    """Every stock's bars between two dates, in date order per stock."""
    return prices.price_range(_bars(spark, root), start_date, end_date)


def price_asof(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30, lookback_factor: int = 2) -> DataFrame:
    """Last bar on or before ``as_of - lookback_factor * days`` per stock."""
    return prices.price_asof(_bars(spark, root), as_of, days, lookback_factor)


def period_return(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Percent return per stock from about ``days`` ago to its latest close."""
    return prices.period_return(_bars(spark, root), as_of, days)


def volatility(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Mean and population deviation of percent returns over each stock's last bars."""
    return prices.volatility(_bars(spark, root), as_of, days)


def volume_stats(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Truncated mean, min and max volume over the last ``days`` calendar days."""
    return prices.volume_stats(_bars(spark, root), as_of, days)


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of stocks, transactions and the latest bar date."""
    return prices.market_summary(_stocks(spark, root), _trades(spark, root), _bars(spark, root))


def list_stocks(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Registered stocks by code, optionally the first ``n``."""
    return prices.list_stocks(_stocks(spark, root), n)


def stock_lookup(spark: SparkSession, root: str, codes=("1050", "1100", "1101", "1187", "9999")) -> DataFrame:
    """Code, name and registration time for requested codes."""
    return prices.stock_lookup(_stocks(spark, root), codes)


def top_gainers(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Largest gainers on the market's latest bar date."""
    return prices.top_gainers(_bars(spark, root), _stocks(spark, root), limit)


def top_losers(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Largest losers on the market's latest bar date."""
    return prices.top_losers(_bars(spark, root), _stocks(spark, root), limit)


def recent_transactions(spark: SparkSession, root: str, symbol: str | None = None, limit: int = 100) -> DataFrame:
    """The newest ``limit`` trades, for one symbol or all."""
    return prices.recent_transactions(_trades(spark, root), symbol, limit)


def daily_with_basic(spark: SparkSession, root: str) -> DataFrame:
    """Bars with the stock's name, market and industry."""
    return prices.daily_with_basic(_bars(spark, root), _stocks(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """5, 20 and 60-bar moving averages of close."""
    return prices.moving_averages(_bars(spark, root))


def rolling_volatility(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    """Trailing ``window``-return population volatility per bar."""
    return prices.rolling_volatility(_bars(spark, root), window)


def stock_monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month bars per stock."""
    return prices.stock_monthly_bars(_bars(spark, root))


def volume_leaders(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Each day's ``n`` highest-volume stocks."""
    return prices.volume_leaders(_bars(spark, root), _stocks(spark, root), n)


def bar_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars breaking a price or volume sanity rule."""
    return prices.bar_consistency_audit(_bars(spark, root))


def stock_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing market days and longest suspension per stock."""
    return prices.stock_gap_audit(_bars(spark, root))


# ---- movers -------------------------------------------------------------

def top50_history_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Top-50 gainer and loser rankings for every trading day (not written)."""
    return movers.top50_history(_bars(spark, root), _stocks(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-day approximate 5th, 50th and 95th percentile of daily changes."""
    return trades.approx_return_quantiles(prices.daily_change(_bars(spark, root)))


# ---- calendar -----------------------------------------------------------

def gap_dates(spark: SparkSession, root: str, start="2023-01-02", end=AS_OF) -> DataFrame:
    """Weekdays without any bar."""
    return calendar.gap_dates(spark, _bars(spark, root), start, end)


def prev_trading_day(spark: SparkSession, root: str, probes=None) -> DataFrame:
    """Previous market date for each probe."""
    return calendar.prev_trading_day(spark, _bars(spark, root), probes)


def resolve_trade_date(spark: SparkSession, root: str, probes=None) -> DataFrame:
    """Probe or previous market date."""
    return calendar.resolve_trade_date(spark, _bars(spark, root), probes)


def pending_load_dates(spark: SparkSession, root: str, as_of=AS_OF, lookback: int = 5, include_as_of: bool = False,
                       range_start="2026-04-01", range_end="2026-04-30") -> DataFrame:
    """Weekdays a daily load must fetch."""
    return calendar.pending_load_dates(spark, _bars(spark, root), as_of, lookback, include_as_of, range_start, range_end)


# ---- sectors ------------------------------------------------------------

def industry_sector_map(spark: SparkSession, root: str) -> DataFrame:
    """Industry texts that name a sector, with the sector code."""
    return sectors.industry_sector_map(_stocks(spark, root), _sectors(spark, root))


def industry_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct industry, mapped or unmapped."""
    return sectors.industry_mapping_audit(_stocks(spark, root), _sectors(spark, root))


def distinct_industries(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct non-blank industries."""
    return sectors.distinct_industries(_stocks(spark, root))


def sector_vwap_preview(spark: SparkSession, root: str, trade_date=AS_OF) -> DataFrame:
    """Dry-run close VWAP per industry for one day."""
    return sectors.sector_vwap_preview(_bars(spark, root), _stocks(spark, root), _sectors(spark, root), trade_date)


def sector_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt sector bar history (not written)."""
    return sectors.rebuild_sector_history(_bars(spark, root), _stocks(spark, root), _sectors(spark, root))


def sector_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sector bars (rebuilt history) with the sector name."""
    return sectors.sector_daily(sector_history(spark, root), _sectors(spark, root))


def sector_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Advancers, decliners and unchanged stocks per sector and day."""
    membership = sectors.stock_sectors(_stocks(spark, root), _sectors(spark, root))
    return sectors.sector_breadth(prices.daily_change(_bars(spark, root)), membership)


def sector_relative_strength(spark: SparkSession, root: str) -> DataFrame:
    """Stock change against its sector's change on the same day."""
    membership = sectors.stock_sectors(_stocks(spark, root), _sectors(spark, root))
    return sectors.sector_relative_strength(
        prices.daily_change(_bars(spark, root)), membership, sector_history(spark, root)
    )


def sector_momentum_rank(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    """Sectors ranked on every day by their trailing return."""
    return sectors.sector_momentum_rank(sector_history(spark, root), _sectors(spark, root), window)


def sector_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of daily change for every pair of sectors."""
    # The sector dimension is a fixed, small table; its codes name the pivot columns.
    codes = [r.code for r in _sectors(spark, root).select("code").distinct().collect()]
    return sectors.sector_return_correlation(sector_history(spark, root), codes)


# ---- feeds (read-only views) ----------------------------------------------

def quote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows the daily load drops, with the first reason."""
    return quotes.quote_rejects(read_table(spark, root, "daily_payloads"))


def landing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landings per feed and day, usable landings and lateness."""
    return quotes.landing_summary(read_table(spark, root, "daily_payloads"))


def institutional_flows(spark: SparkSession, root: str) -> DataFrame:
    """Net institutional flows per stock and day from the landed payloads."""
    return quotes.flow_batch(read_table(spark, root, "daily_payloads"))


def institutional_recent(spark: SparkSession, root: str, as_of=FEED_AS_OF) -> DataFrame:
    """Flow rows from the last thirty days before ``as_of``, unaggregated."""
    flows = institutional_flows(spark, root)
    return flows.where(F.col("trade_date") >= F.date_sub(prices._date(as_of), 30))


def institutional_flow_summary(spark: SparkSession, root: str, as_of=FEED_AS_OF, days: int = 30) -> DataFrame:
    """Net institutional flows per stock summed over the ``days`` before ``as_of`` (inclusive).

    One row per stock with flows in the window: the four net flows summed,
    the number of flow days, and the latest day in the window.  The sums are
    partial aggregates, so a heavily traded stock combines map-side.
    """
    as_of_c = prices._date(as_of)
    window = F.col("trade_date").between(F.date_sub(as_of_c, days), as_of_c)
    flows = institutional_flows(spark, root).where(window)
    return flows.groupBy("stock_code").agg(
        *[F.sum(c).alias(c) for c in quotes.FLOW_COLUMNS],
        F.count(F.lit(1)).alias("flow_days"),
        F.max("trade_date").alias("last_date"),
    )


def merged_daily_bars(spark: SparkSession, root: str, load_time=None) -> DataFrame:
    """Stored bars with the landed quote payloads merged in (not written)."""
    from marketlake.plans.loads import DEFAULT_LOAD_TIME, merge_quotes

    return merge_quotes(_bars(spark, root), read_table(spark, root, "daily_payloads"), load_time or DEFAULT_LOAD_TIME)


def flow_return_join(spark: SparkSession, root: str) -> DataFrame:
    """Institutional net flows beside the same day's price change (merged bars)."""
    changes = prices.daily_change(merged_daily_bars(spark, root))
    flows = institutional_flows(spark, root)
    return changes.join(flows, ["stock_code", "trade_date"]).select(
        "stock_code", "trade_date", "change_percent", "foreign_buy", "trust_buy", "dealer_buy", "total"
    )


def fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Load-log projection for status display."""
    return audits.fetch_status(read_table(spark, root, "fetch_log"))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations per table and declared rule."""
    return audits.constraint_violations(
        _stocks(spark, root), _bars(spark, root), _sectors(spark, root), read_table(spark, root, "fetch_log")
    )


# ---- fundamentals -------------------------------------------------------


def quarterly_profit(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly margins joined with EPS, one row per stock and quarter (not written)."""
    return quarterly.quarterly_filings(read_table(spark, root, "quarterly_files"))


def margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-over-quarter margin changes."""
    return quarterly.margin_trend(quarterly_profit(spark, root))


def eps_trailing_four(spark: SparkSession, root: str) -> DataFrame:
    """Trailing four-quarter EPS."""
    return quarterly.eps_trailing_four(quarterly_profit(spark, root))


def quarterly_with_latest_price(spark: SparkSession, root: str) -> DataFrame:
    """Quarter rows with the stock's overall latest close."""
    return quarterly.quarterly_with_latest_price(quarterly_profit(spark, root), prices.latest_price(_bars(spark, root)))


# ---- indexes ------------------------------------------------------------

def index_history_bars(spark: SparkSession, root: str) -> DataFrame:
    """Loaded index bars (stored history plus watermark appends), not written."""
    final, _ = idx.load_index_bars(read_table(spark, root, "index_history"))
    return final


def index_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Latest date per index symbol in the downloaded history."""
    cleaned = idx.clean_index_history(read_table(spark, root, "index_history"))
    return idx.index_watermarks(cleaned)


def index_daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily percent change of each loaded index."""
    return idx.index_daily_change(index_history_bars(spark, root))


def stock_vs_index_change(spark: SparkSession, root: str) -> DataFrame:
    """Stock change beside the local index change."""
    return idx.stock_vs_index_change(prices.daily_change(_bars(spark, root)), index_history_bars(spark, root))


def stock_market_beta(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each stock moves with the local index."""
    return idx.stock_market_beta(stock_vs_index_change(spark, root))


# ---- trades -------------------------------------------------------------

def trade_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV and VWAP per symbol from trades."""
    return trades.trade_daily_bars(_trades(spark, root))


def trade_side_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Buy and sell quantity per symbol and day with imbalance."""
    return trades.trade_side_imbalance(_trades(spark, root))


def trade_bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Trades priced outside the stored bar's range, per stock and day."""
    return trades.trade_bar_reconciliation(_trades(spark, root), _bars(spark, root))


def approx_distinct_symbols_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct symbols traded per day."""
    return trades.approx_distinct_symbols_per_day(_trades(spark, root))


def approx_trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th-percentile trade size per symbol."""
    return trades.approx_trade_size_quantiles(_trades(spark, root))


def heavy_hitter_symbols(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Symbols holding at least ``threshold`` of all trades."""
    return trades.heavy_hitter_symbols(_trades(spark, root), threshold)


def price_bar_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every version of each daily bar with the time it was valid, and return them."""
    path = f"{out or new_run_dir(spark, 'price_bar_versions')}/price_bar_versions"
    versions = point_in_time.price_bar_versions(_bars(spark, root), quotes.valid_quotes(read_table(spark, root, "daily_payloads")))
    return spark.read.parquet(write_table(versions, path))


def quarterly_profit_gaps(spark: SparkSession, root: str, first=(2023, "Q1"), last=(2025, "Q4")) -> DataFrame:
    """Quarters of traded stocks whose profit figures are missing or incomplete."""
    requests = statements.statement_requests(read_table(spark, root, "statement_payloads"))
    return audits.quarterly_profit_gaps(_bars(spark, root), loads.consolidate_quarterly_profit(spark, root), requests, first, last)


# ---- research -----------------------------------------------------------

def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """MACD, stochastic K and D, and relative strength for every stock and day."""
    return indicators.technical_indicators(_bars(spark, root))


def momentum_backtest(spark: SparkSession, root: str, lookback: int = 6, groups: int = 10) -> DataFrame:
    """Next month's mean return of stocks grouped by their past return."""
    return research.momentum_backtest(stock_monthly_bars(spark, root), lookback, groups)


def trading_profit(spark: SparkSession, root: str) -> DataFrame:
    """Realised profit and open position per symbol and day, first in, first out."""
    return profit.trading_profit(_trades(spark, root))
