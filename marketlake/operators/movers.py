"""Daily gainer and loser rankings (top 50 per day and category).

Changes follow ``daily_change``: bars with a NULL or non-positive close are
dropped first, the previous close is the stock's latest earlier remaining bar
however old, and a rounded change of exactly 0 is not ranked.  'gainer' sorts
descending and 'loser' ascending, ties by code; a stock can appear in both
lists when few stocks rose or fell that day.

Ranking is a per-(day, category) ``row_number() <= 50``; Spark plans it as a
group limit that trims each partition before the shuffle, so a day with many
stocks never ships more than 50 rows per category per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.prices import changes_on, daily_change

CATEGORIES = ("gainer", "loser")
TOP_N = 50


def rank_movers(changes: DataFrame, stocks: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rank precomputed daily changes into the stored top-50 layout."""
    ranked_input = changes.where(F.col("change_percent") != 0).withColumn(
        "category", F.explode(F.array(*[F.lit(c) for c in CATEGORIES]))
    )
    signed = F.when(F.col("category") == "gainer", -F.col("change_percent")).otherwise(F.col("change_percent"))
    w = Window.partitionBy("trade_date", "category").orderBy(signed, F.col("stock_code"))
    ranked = ranked_input.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    names = stocks.select("stock_code", "stock_name")
    return ranked.join(names, "stock_code", "left").select(
        "trade_date",
        "category",
        F.col("rank").cast("int").alias("rank"),
        "stock_code",
        F.coalesce("stock_name", "stock_code").alias("name"),
        "change_percent",
        "change_amount",
        F.col("close").alias("close_price"),
        "volume",
    )


def top50_history(bars: DataFrame, stocks: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rankings for every trading day of the bar history in one pass."""
    return rank_movers(daily_change(bars), stocks, top_n)


def resolve_ranking_day(bars: DataFrame, requested: Column) -> Column:
    """The requested day if it has bars, else the latest earlier bar day, else the day before.

    Returned as a scalar-subquery column: Spark evaluates it once as a small
    aggregate over the date column.
    """
    days = bars.select("trade_date")
    on_day = days.where(F.col("trade_date") == requested).agg(F.max("trade_date")).scalar()
    before = days.where(F.col("trade_date") < requested).agg(F.max("trade_date")).scalar()
    return F.coalesce(on_day, before, F.date_sub(requested, 1))


def daily_top50(bars: DataFrame, stocks: DataFrame, trade_date, top_n: int = TOP_N) -> DataFrame:
    """Rankings for one requested day (resolved to a trading day).

    Only that day's bars are ranked; each stock's previous close is an
    aggregate over earlier bars, so no window runs over the history.
    """
    from marketlake.operators.prices import _date

    day = resolve_ranking_day(bars, _date(trade_date))
    return rank_movers(changes_on(bars, day), stocks, top_n)


def changed_keys_start(before: DataFrame, after: DataFrame) -> Column:
    """Earliest trade_date whose bar was inserted or whose prices or volume changed.

    ``before`` and ``after`` are bar tables; the comparison is a full outer
    join on the key with a null-safe comparison of the five measures.
    """
    cols = ["open", "high", "low", "close", "volume"]
    b = before.select("stock_code", "trade_date", *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("in_b"))
    a = after.select("stock_code", "trade_date", *cols, F.lit(True).alias("in_a"))
    j = a.join(b, ["stock_code", "trade_date"], "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"b_{c}"))
    changed = j.where(F.col("in_b").isNull() | ~same)
    return changed.agg(F.min("trade_date")).scalar()


def earliest_batch_change(before: DataFrame, batch: DataFrame) -> Column:
    """Earliest trade_date a merge of ``batch`` (one row per key) inserts or changes.

    Only keys present in the batch can change, so the batch is compared with
    the stored bars at its own keys; the rest of the history is not joined.
    """
    cols = ["open", "high", "low", "close", "volume"]
    stored = before.select("stock_code", "trade_date", *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("in_b"))
    j = batch.select("stock_code", "trade_date", *cols).join(stored, ["stock_code", "trade_date"], "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"b_{c}"))
    return j.where(F.col("in_b").isNull() | ~same).agg(F.min("trade_date")).scalar()


def refresh_rankings(before: DataFrame, after: DataFrame, stocks: DataFrame, top_n: int = TOP_N,
                     start: Column | None = None) -> DataFrame:
    """Rankings of every day on or after the earliest day a merge changed.

    A corrected day changes its own ranks and the next bar's previous close,
    so everything from the earliest change onward is recomputed; earlier days
    keep their stored ranking.  Only bars from the last valid close before the
    earliest change are read by the window.  ``start`` may be given (e.g. from
    ``earliest_batch_change``); otherwise the two bar tables are compared.
    """
    if start is None:
        start = changed_keys_start(before, after)
    valid = after.where(F.col("close") > 0)
    # Each stock's last valid bar before the start seeds the look-back.
    seed = (
        valid.where(F.col("trade_date") < start)
        .groupBy("stock_code")
        .agg(F.max("trade_date").alias("seed_date"))
    )
    tail = valid.join(seed, "stock_code", "left").where(
        F.col("seed_date").isNull() | (F.col("trade_date") >= F.col("seed_date"))
    ).drop("seed_date")
    changes = daily_change(tail).where(F.col("trade_date") >= start)
    return rank_movers(changes, stocks, top_n)


TOP50_HISTORY_SQL = """
WITH v AS (
  SELECT stock_code, trade_date, close, volume,
         lag(close) OVER (PARTITION BY stock_code ORDER BY trade_date) AS prev_close
  FROM price_bars WHERE close > 0
), c AS (
  SELECT *, CAST(round(close * 100) AS HUGEINT) - CAST(round(prev_close * 100) AS HUGEINT) AS a,
         CAST(round(prev_close * 100) AS HUGEINT) AS p
  FROM v WHERE prev_close IS NOT NULL
), d AS (
  SELECT stock_code, trade_date, close, volume, CAST(close - prev_close AS DECIMAL(10,2)) AS change_amount,
         CAST(sign(a) * ((2 * abs(a) * 10000 + p) // (2 * p)) AS DECIMAL(18,0)) AS pct_cents
  FROM c
), r AS (
  SELECT d.*, cat.category,
         row_number() OVER (PARTITION BY trade_date, cat.category
                            ORDER BY CASE WHEN cat.category = 'gainer' THEN -pct_cents ELSE pct_cents END, stock_code) AS rank
  FROM d, (VALUES ('gainer'), ('loser')) cat(category)
  WHERE pct_cents <> 0
)
SELECT trade_date, category, CAST(rank AS INTEGER) AS rank, stock_code, coalesce(s.stock_name, stock_code) AS name,
       CAST(pct_cents AS DOUBLE) / 100 AS change_percent, change_amount, close AS close_price, volume
FROM r LEFT JOIN listed_stocks s USING (stock_code)
WHERE rank <= 50
"""

PUBLISH_DAILY_TOP50_SQL = TOP50_HISTORY_SQL.replace(
    "WHERE rank <= 50",
    """WHERE rank <= 50 AND trade_date = (
  SELECT coalesce((SELECT max(trade_date) FROM price_bars WHERE trade_date = DATE '2026-03-31'),
                  (SELECT max(trade_date) FROM price_bars WHERE trade_date < DATE '2026-03-31'),
                  DATE '2026-03-31' - INTERVAL 1 DAY))""",
)
