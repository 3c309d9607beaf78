"""Realised profit and open positions, sales matched to purchases first in, first out.

The k-th share sold belongs to the k-th share bought, so no pair of trades has to be
formed.  With m the smaller of the shares bought and sold by the end of a day,
the profit so far is what the first m shares sold brought less what the first m bought cost.  Each
is a running total, read at one share number: first in totals per hour, whose
number is bounded by the calendar, then among the trades of that one hour.  So
no task holds all trades of a heavily traded symbol, and trades are exchanged only
twice: to drop copies and sum up the hours, and to look for the share numbers among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.cells import clean_cell
from marketlake.operators.trades import SIDES

MONEY = "decimal(38,2)"


def _before(column: str, line) -> Column:
    """The running total of ``column`` over the rows before this one."""
    return F.coalesce(F.sum(column).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _at_last_step(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of rows that are steps or points, each point with the last ``step`` that starts at or before its ``at``."""
    line = Window.partitionBy(*keys).orderBy("at", F.col("step").isNull())
    return rows.withColumn("step", F.last("step", ignorenulls=True).over(line)).where(F.col("point").isNotNull())


def trading_profit(trades: DataFrame) -> DataFrame:
    """Per symbol and day: profit realised on it, position at its end, and what the open shares cost or brought.

    A match is booked on the day of its later trade; selling before buying is a short sale.  Trades without a
    side or a positive quantity are ignored, and a repeated delivery counts once.
    """
    told = trades.withColumn("side", F.lower(clean_cell(F.col("side")))).where(F.col("side").isin(*SIDES) & (F.col("quantity") > 0))
    hourly = told.withColumns({"symbol": clean_cell(F.col("symbol")), "hour": F.date_trunc("hour", "traded_at")})
    # Copies of a trade are in the same hour.
    counted = hourly.select("symbol", "hour", "side", "traded_at", "trade_id", "price", "quantity").repartition("symbol", "hour").distinct()
    money = (F.col("price") * F.col("quantity")).cast(MONEY)
    hours = counted.groupBy("symbol", "side", "hour").agg(F.sum("quantity").alias("shares"), F.sum(money).cast(MONEY).alias("money"))

    of_side = lambda column, side: F.sum(F.when(F.col("side") == side, F.col(column)).otherwise(0))
    so_far = Window.partitionBy("symbol").orderBy("trade_date")
    totals = {"bought": ("shares", "buy"), "sold": ("shares", "sell"), "paid": ("money", "buy"), "earned": ("money", "sell")}
    days = hours.groupBy("symbol", F.to_date("hour").alias("trade_date")).agg(*[of_side(*of).alias(name) for name, of in totals.items()])
    days = days.select("symbol", "trade_date", *[F.sum(name).over(so_far).alias(name) for name in totals])
    # Only the side with more shares has to be read inside its running total.
    points = days.select(
        "symbol", F.when(F.col("bought") > F.col("sold"), "buy").otherwise("sell").alias("side"), F.least("bought", "sold").alias("at"),
        F.struct("trade_date", *totals).alias("point"),
    )

    in_time = Window.partitionBy("symbol", "side").orderBy("hour")
    steps = hours.select("symbol", "side", "hour", _before("shares", in_time).alias("at"), _before("money", in_time).alias("money"))
    steps = steps.select("symbol", "side", "at", F.struct("hour", "at", "money").alias("step"))
    found = _at_last_step(steps.unionByName(points, allowMissingColumns=True), ["symbol", "side"])
    in_hour = found.select("symbol", "side", "step.hour", (F.col("at") - F.col("step.at")).alias("at"), F.struct("point.*", F.col("step.money").alias("matched")).alias("point"))

    keys = ["symbol", "side", "hour"]
    # Points have no time and no shares, so they come first and add nothing.
    in_order = Window.partitionBy(*keys).orderBy("traded_at", "trade_id")
    rows = counted.unionByName(in_hour, allowMissingColumns=True).repartition(*keys).withColumn("money", money)
    rows = rows.withColumns({"shares_before": _before("quantity", in_order), "money_before": _before("money", in_order)})
    step = F.when(F.col("point").isNull(), F.struct("price", "shares_before", "money_before"))
    found = _at_last_step(rows.select(*keys, F.coalesce("at", "shares_before").alias("at"), step.alias("step"), "point"), keys)
    part = F.col("step.money_before") + (F.col("at") - F.col("step.shares_before")) * F.col("step.price")
    found = found.select("symbol", "side", "point.*", part.alias("part")).withColumn("matched", (F.col("matched") + F.col("part")).cast(MONEY))

    long = F.col("side") == "buy"
    profit = F.when(long, F.col("earned") - F.col("matched")).otherwise(F.col("matched") - F.col("paid"))
    open_cost = F.when(long, F.col("paid")).otherwise(F.col("earned")) - F.col("matched")
    ended = found.select("symbol", "trade_date", profit.alias("profit"), (F.col("bought") - F.col("sold")).alias("position"), open_cost.alias("open_cost"))
    return ended.select(
        "symbol", "trade_date", (F.col("profit") - F.lag("profit", 1, 0).over(so_far)).cast("decimal(20,2)").alias("realised_profit"),
        F.col("position").cast("bigint").alias("position"), F.col("open_cost").cast("decimal(20,2)").alias("open_cost"),
    )
