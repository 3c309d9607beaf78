"""Alerts for stocks that move far from their last stored close within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct_change, time_then_id_key
from marketlake.operators.prices import valid_closes

ALERT_COLUMNS = ["symbol", "trade_date", "direction", "alerted_at", "price", "prev_close", "change_pct"]


def closes_before(days: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` to ``days(symbol, trade_date)``, the stock's last usable close before each day; days without one are left out."""
    closes = valid_closes(bars).select(F.col("stock_code").alias("symbol"), "trade_date", "close")
    # A day's own close comes after the day itself in the line.
    line = Window.partitionBy("symbol").orderBy("trade_date", F.col("close").isNotNull())
    both = closes.unionByName(days.select("symbol", "trade_date"), allowMissingColumns=True)
    return both.withColumn("prev_close", F.last("close", ignorenulls=True).over(line)).where("close is null and prev_close is not null").drop("close")


def first_moves(trades: DataFrame, bars: DataFrame, threshold: float = 5) -> DataFrame:
    """Each symbol's first trade of a day that lies ``threshold`` percent or more above or below its last stored close.

    Trades are folded to one row per price before they meet the closes, so a heavily traded
    symbol sends few rows.  ``order_key`` puts moves in order of time, then trade.
    """
    key = time_then_id_key(F.col("traded_at"), F.col("trade_id"))
    priced = trades.groupBy("symbol", F.to_date("traded_at").alias("trade_date"), "price").agg(
        F.min(key).alias("order_key"), F.min("traded_at").alias("alerted_at")
    )
    closes = closes_before(priced.select("symbol", "trade_date").distinct(), bars)
    moves = priced.join(closes, ["symbol", "trade_date"]).withColumn("change_pct", pct_change("price", "prev_close", precision=20))
    direction = F.when(F.col("change_pct") >= threshold, "up").when(F.col("change_pct") <= -threshold, "down")
    return earliest_alerts(moves.withColumn("direction", direction).where("direction is not null"))


def earliest_alerts(moves: DataFrame) -> DataFrame:
    """One alert per symbol, day and direction, in whatever parts the moves were found."""
    told = [F.min_by(c, "order_key").alias(c) for c in ALERT_COLUMNS[3:]]
    return moves.groupBy(*ALERT_COLUMNS[:3]).agg(F.min("order_key").alias("order_key"), *told)
