"""Tables for research: the market screen, a momentum back-test and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct_change, ratio_round
from marketlake.operators.prices import valid_closes


def price_and_range(bars: DataFrame, days: int = 364) -> DataFrame:
    """Each stock's latest usable close with the greatest and least one of the ``days`` before it."""
    last = F.max("trade_date").over(Window.partitionBy("stock_code"))
    recent = valid_closes(bars).select("stock_code", "trade_date", "close", last.alias("price_date"))
    return recent.where(F.col("trade_date") >= F.date_sub("price_date", days)).groupBy("stock_code").agg(
        F.max("trade_date").alias("price_date"), F.max_by("close", "trade_date").alias("close"),
        F.max("close").alias("high_52w"), F.min("close").alias("low_52w"),
    )


def stock_screener(stocks: DataFrame, bars: DataFrame, trailing_eps: DataFrame, revenue: DataFrame, recent_flows: DataFrame) -> DataFrame:
    """One row per registered stock: price, yearly range, price-earnings ratio, revenue growth and recent flow.

    ``trailing_eps`` has a row per stock and quarter and ``revenue`` one per stock and month; the
    latest counts.  Figures without a source row are NULL, as is the ratio of a stock without profit.
    """
    eps = trailing_eps.groupBy("stock_code").agg(F.max_by("eps_ttm", F.struct("year", "quarter")).alias("eps_ttm"))
    growth = revenue.groupBy("stock_code").agg(F.max_by("revenue_yoy", "year_month").alias("revenue_yoy"))
    flow = recent_flows.groupBy("stock_code").agg(F.sum("total").alias("net_flow_30d"))
    screen = stocks.select("stock_code", "stock_name", "market", "industry")
    for figures in (price_and_range(bars), eps, growth, flow):
        screen = screen.join(figures, "stock_code", "left")
    pe = F.when(F.col("eps_ttm") > 0, ratio_round("close", "eps_ttm", precision=20))
    return screen.select(
        "stock_code", "stock_name", "market", "industry", "price_date", "close", "high_52w", "low_52w",
        "eps_ttm", pe.alias("pe"), "revenue_yoy", "net_flow_30d",
    )


def momentum_backtest(monthly_bars: DataFrame, lookback: int = 6, groups: int = 10) -> DataFrame:
    """Mean return over the next month of stocks grouped by their return over the last ``lookback`` months.

    A month takes the stocks with a bar in it, in the month after it and in the one ``lookback`` before.
    Group 1 holds the weakest; with fewer stocks than groups some groups are missing.
    """
    at = F.year("month") * 12 + F.month("month")
    line = Window.partitionBy("stock_code").orderBy("at")
    close_in = lambda months: F.first("close").over(line.rangeBetween(months, months))
    closes = monthly_bars.withColumn("at", at).select("stock_code", "month", "close", close_in(-lookback).alias("past"), close_in(1).alias("next"))
    signals = closes.where("past is not null and next is not null").select(
        "stock_code", "month", ratio_round("close", "past", out_scale=6, precision=20).alias("signal"),
        ((F.col("next") - F.col("close")).cast("double") / F.col("close").cast("double") * 100).alias("next_return"),
    )
    # One month's window holds a row per stock.
    place = F.row_number().over(Window.partitionBy("month").orderBy("signal", "stock_code"))
    count = F.count("*").over(Window.partitionBy("month"))
    group = F.call_function("div", (place - 1) * groups, count).cast("int") + 1
    return signals.withColumn("group_no", group).groupBy("month", "group_no").agg(
        F.count("*").alias("stocks"), F.avg("next_return").alias("mean_return")
    )


def following_return(changes: DataFrame, horizon: int = 5) -> DataFrame:
    """Add ``target_pct``, the percent change of close to the stock's row ``horizon`` rows later."""
    later = F.lead("close", horizon).over(Window.partitionBy("stock_code").orderBy("trade_date"))
    return changes.withColumn("later", later).withColumn("target_pct", pct_change("later", "close", precision=20)).drop("later")


def stock_feature_table(changes: DataFrame, averages: DataFrame, volatility: DataFrame, sector_strength: DataFrame,
                        index_change: DataFrame, flows: DataFrame, fundamentals: DataFrame, horizon: int = 5) -> DataFrame:
    """One wide row per stock and day of ``changes``, with the return over the next ``horizon`` rows as the target.

    Every other input is keyed by stock and day and says only what was known on that day.  Of a stock's several
    sectors the one with the smallest code counts.
    """
    key = ["stock_code", "trade_date"]
    sector = sector_strength.groupBy(*key).agg(F.min_by("relative_pct", "sector_code").alias("sector_relative_pct"))
    table = following_return(changes.select(*key, "close", "change_percent"), horizon)
    parts = (
        averages, volatility, sector, index_change.select(*key, F.col("excess_pct").alias("index_excess_pct")),
        flows.select(*key, F.col("total").alias("net_flow")), fundamentals.select(*key, "revenue_yoy", "gross_margin", "aftertax_margin", "eps"),
    )
    for part in parts:
        table = table.join(part, key, "left")
    return table.select(
        *key, "close", "change_percent", "ma_5", "ma_20", "ma_60", "vol", "sector_relative_pct", "index_excess_pct",
        "net_flow", "revenue_yoy", "gross_margin", "aftertax_margin", "eps", "target_pct",
    )


# ---- reference SQL -------------------------------------------------------

MOMENTUM_BACKTEST_SQL = """
WITH months AS (
    SELECT stock_code, CAST(date_trunc('month', trade_date) AS DATE) AS month, last(close ORDER BY trade_date) AS close
    FROM price_bars WHERE close > 0 GROUP BY ALL
), signals AS (
    SELECT m.stock_code, m.month, round(CAST(m.close AS DOUBLE) / p.close, 6) AS signal,
           (CAST(n.close AS DOUBLE) - m.close) / m.close * 100 AS next_return
    FROM months m
    JOIN months p ON p.stock_code = m.stock_code AND p.month = m.month - INTERVAL 6 MONTH
    JOIN months n ON n.stock_code = m.stock_code AND n.month = m.month + INTERVAL 1 MONTH
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY signal, stock_code) AS place, count(*) OVER (PARTITION BY month) AS n
    FROM signals
)
SELECT month, CAST((place - 1) * 10 // n + 1 AS INTEGER) AS group_no, count(*) AS stocks, avg(next_return) AS mean_return
FROM placed GROUP BY ALL
"""
