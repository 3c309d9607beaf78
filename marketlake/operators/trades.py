"""Analytics over executed trades, the largest table.

Trades arrive with about 0.4 % delivered twice (identical rows, same
trade_id), out of time order, and with padded symbols.  Every job first trims
the symbol and removes repeated deliveries by ``trade_id``.  That shuffle is
hashed on the trade id, so a hot symbol (one stock can hold a large share of
all trades) is spread across every task; later aggregations by symbol combine
map-side, so the hot symbol is never gathered into one task either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.cells import clean_cell
from marketlake.functions.numeric import ratio_round, time_then_id_key

SESSION_GAP = "INTERVAL '5' MINUTE"
SIDES = ("buy", "sell")


TRADE_COLUMNS = ["trade_id", "symbol", "traded_at", "price", "quantity", "side"]


def clean_trades(trades: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trimmed symbols and one row per trade_id.

    Repeated deliveries are identical rows, so removing them is a ``distinct``
    over the needed columns: a hash aggregate keyed by the whole row (spread
    evenly by the unique trade id), with no sort and no per-column buffers.
    """
    cols = columns or TRADE_COLUMNS
    if "trade_id" not in cols:
        cols = ["trade_id", *cols]
    return trades.withColumn("symbol", clean_cell(F.col("symbol"))).select(*cols).distinct()


def _first_last():
    """Price of the earliest and latest trade, ties broken by trade id (hash-aggregable key)."""
    order = time_then_id_key(F.col("traded_at"), F.col("trade_id"))
    return F.min_by("price", order), F.max_by("price", order)


def trade_daily_bars(trades: DataFrame) -> DataFrame:
    """Daily OHLC, volume, trade count and VWAP per symbol from executed trades."""
    t = clean_trades(trades, ["symbol", "traded_at", "price", "quantity"]).where(F.col("quantity").isNotNull())
    first, last = _first_last()
    agg = t.groupBy("symbol", F.to_date("traded_at").alias("trade_date")).agg(
        first.alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), last.alias("close"),
        F.sum("quantity").alias("volume"), F.count(F.lit(1)).alias("trades"),
        F.sum((F.col("price") * F.col("quantity")).cast("decimal(38,2)")).alias("pv"),
    )
    return agg.select(
        "symbol", "trade_date", "open", "high", "low", "close", F.col("volume").cast("bigint").alias("volume"),
        "trades", ratio_round(F.col("pv"), F.col("volume"), num_scale=2, den_scale=0, out_scale=4, precision=20).alias("vwap"),
    )


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute OHLCV bars per symbol (batch form of the streaming job)."""
    t = clean_trades(trades, ["symbol", "traded_at", "price", "quantity"]).where(F.col("quantity").isNotNull())
    return minute_bar_aggregate(t)


def minute_bar_aggregate(t: DataFrame) -> DataFrame:
    first, last = _first_last()
    return t.groupBy("symbol", F.date_trunc("minute", "traded_at").cast("timestamp_ntz").alias("minute_start")).agg(
        first.alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), last.alias("close"),
        F.sum("quantity").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("trades"),
    )


def minute_start() -> Column:
    return F.date_trunc("minute", "traded_at").cast("timestamp_ntz")


def partial_minute_bars(t: DataFrame, *more: Column) -> DataFrame:
    """Bars per ``symbol`` and ``minute_start`` that keep their first and last ordering keys, so they can be combined later."""
    key = time_then_id_key(F.col("traded_at"), F.col("trade_id"))
    return t.groupBy("symbol", "minute_start").agg(
        F.min(key).alias("first_key"), F.max(key).alias("last_key"),
        F.min_by("price", key).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("quantity").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("trades"), *more,
    )


def combine_minute_bars(bars: DataFrame) -> DataFrame:
    """Fold several partial bars of the same (symbol, minute) into one (an associative merge)."""
    return bars.groupBy("symbol", "minute_start").agg(
        F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key"),
        F.min_by("open", "first_key").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "last_key").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"), F.sum("trades").cast("bigint").alias("trades"),
    )


def trade_side_imbalance(trades: DataFrame) -> DataFrame:
    """Buy and sell quantity per symbol and day with the order-flow imbalance."""
    side = F.lower(clean_cell(F.col("side")))
    t = clean_trades(trades, ["symbol", "traded_at", "quantity", "side"]).withColumn("side_n", side).where(F.col("side_n").isin(*SIDES) & F.col("quantity").isNotNull())
    agg = t.groupBy("symbol", F.to_date("traded_at").alias("trade_date")).agg(
        F.sum(F.when(F.col("side_n") == "buy", F.col("quantity")).otherwise(0)).cast("bigint").alias("buy_quantity"),
        F.sum(F.when(F.col("side_n") == "sell", F.col("quantity")).otherwise(0)).cast("bigint").alias("sell_quantity"),
    )
    total = F.col("buy_quantity") + F.col("sell_quantity")
    return agg.withColumn(
        "imbalance", F.when(total != 0, (F.col("buy_quantity") - F.col("sell_quantity")) / total)
    )


def trade_bar_reconciliation(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Per stock and day, trades priced outside the stored bar's low-high range.

    Trades are first collapsed to (symbol, day, price) counts map-side, so the
    join with the bars moves one row per price level instead of one per trade.
    """
    levels = (
        clean_trades(trades, ["symbol", "traded_at", "price"])
        .groupBy(F.col("symbol").alias("stock_code"), F.to_date("traded_at").alias("trade_date"), "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    b = bars.where(F.col("low").isNotNull() & F.col("high").isNotNull()).select("stock_code", "trade_date", "low", "high")
    j = levels.join(b, ["stock_code", "trade_date"])
    outside = (F.col("price") < F.col("low")) | (F.col("price") > F.col("high"))
    p, lo, hi = (F.col(c).cast("double") for c in ("price", "low", "high"))
    excess = F.when(F.col("price") > F.col("high"), F.try_divide(p - hi, hi) * 100).when(
        F.col("price") < F.col("low"), F.try_divide(lo - p, lo) * 100
    )
    return j.groupBy("stock_code", "trade_date").agg(
        F.sum("n").cast("bigint").alias("trades"),
        F.sum(F.when(outside, F.col("n")).otherwise(0)).cast("bigint").alias("outside"),
        F.max(excess).alias("max_excess_pct"),
    )


def approx_distinct_symbols_per_day(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols traded per day (repeats do not matter)."""
    t = trades.select(clean_cell(F.col("symbol")).alias("symbol"), F.to_date("traded_at").alias("trade_date"))
    return t.groupBy("trade_date").agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))


def approx_trade_size_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th-percentile trade quantity per symbol (mergeable sketches)."""
    t = clean_trades(trades, ["symbol", "quantity"]).where(F.col("quantity").isNotNull())
    q = F.percentile_approx("quantity", [0.5, 0.99], accuracy)
    return t.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "symbol", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p99")
    )


def heavy_hitter_symbols(trades: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Symbols whose share of all (distinct) trades reaches ``threshold``.

    Counts per symbol are combined map-side; the per-symbol table is tiny, so
    the grand total is a window over it rather than a second pass over trades.
    The shares reported are exact, which is within any approximation tolerance.
    """
    counts = clean_trades(trades, ["symbol"]).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select("symbol", share.alias("share")).where(F.col("share") >= threshold)


def approx_return_quantiles(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day, approximate 5th, 50th and 95th percentiles of daily percent changes."""
    q = F.percentile_approx(F.col("change_percent").cast("double"), [0.05, 0.5, 0.95], accuracy)
    return changes.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "trade_date", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def activity_sessions(trades: DataFrame, gap: str = SESSION_GAP, bucket: str = "hour") -> DataFrame:
    """Group each symbol's trades into sessions split by quiet gaps of at least ``gap``.

    Sessionisation is a prefix scan per symbol.  To keep a hot symbol from
    landing in one task, the scan runs in two levels.  Within (symbol, hour)
    buckets, ordinary windows find each trade's predecessor and the latest
    session start so far.  Across buckets, a small summary (one row per
    symbol-hour: first and last trade, last start inside the bucket) carries
    the previous trade time and the latest earlier session start forward.
    The result is exact.
    """
    gap_c = F.expr(gap)
    t = clean_trades(trades, ["symbol", "traded_at", "quantity"]).withColumn(
        "bucket", F.date_trunc(bucket, "traded_at")
    )
    in_bucket = Window.partitionBy("symbol", "bucket").orderBy("traded_at")
    t1 = t.withColumn("prev_in", F.lag("traded_at").over(in_bucket))
    inner_start = F.when(F.col("prev_in").isNotNull() & ((F.col("traded_at") - F.col("prev_in")) >= gap_c),
                         F.col("traded_at"))

    across = Window.partitionBy("symbol").orderBy("bucket")
    summary = t1.groupBy("symbol", "bucket").agg(
        F.min("traded_at").alias("first_ts"), F.max("traded_at").alias("last_ts"),
        F.max(inner_start).alias("last_inner_start"),
    )
    summary = summary.withColumn("prev_bucket_last", F.lag("last_ts").over(across))
    first_is_start = F.col("prev_bucket_last").isNull() | ((F.col("first_ts") - F.col("prev_bucket_last")) >= gap_c)
    summary = summary.withColumn("first_is_start", first_is_start).withColumn(
        "bucket_last_start", F.coalesce("last_inner_start", F.when(F.col("first_is_start"), F.col("first_ts")))
    )
    carry = summary.select(
        "symbol", "bucket", "first_is_start",
        F.max("bucket_last_start").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("carried_start"),
    )

    t2 = t1.join(carry, ["symbol", "bucket"])
    start_ts = F.when(F.col("prev_in").isNull(), F.when(F.col("first_is_start"), F.col("traded_at"))).otherwise(inner_start)
    # By range: trades at the same instant share one session start.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    t3 = t2.withColumn("start_in", F.max(start_ts).over(running))
    sessions = t3.withColumn("session_start", F.coalesce("start_in", "carried_start"))
    return sessions.groupBy("symbol", "session_start").agg(
        F.max("traded_at").alias("session_end"),
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("volume"),
    )


def combine_sessions(partial: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Join sessions found in separate sets of trades wherever less than ``gap`` lies between them.

    A symbol has few sessions however many trades it has, since each takes a stretch of time.
    """
    before = Window.partitionBy("symbol").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quiet = F.col("session_start") - F.max("session_end").over(before) >= F.expr(gap)
    marked = partial.withColumn("opens", F.when(F.coalesce(quiet, F.lit(True)), F.col("session_start")))
    return marked.withColumn("session", F.max("opens").over(so_far)).groupBy("symbol", F.col("session").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("trades").alias("trades"), F.sum("volume").alias("volume")
    )


TRADE_DAILY_BARS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (trade_id) trade_id, trim(symbol) AS symbol, traded_at, price, quantity
  FROM stock_trades ORDER BY trade_id
), a AS (
  SELECT symbol, CAST(traded_at AS DATE) AS trade_date,
         arg_min(price, (traded_at, trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (traded_at, trade_id)) AS close, sum(quantity) AS volume, count(*) AS trades,
         sum(price * quantity) AS pv
  FROM t WHERE quantity IS NOT NULL GROUP BY ALL
)
SELECT symbol, trade_date, open, high, low, close, CAST(volume AS BIGINT) AS volume, trades,
       CAST(sign(pv) * ((2 * abs(CAST(pv * 100 AS HUGEINT)) * 100 + volume) // (2 * volume)) AS DOUBLE) / 10000 AS vwap
FROM a
"""

TRADE_SIDE_IMBALANCE_SQL = """
WITH t AS (
  SELECT DISTINCT ON (trade_id) trade_id, trim(symbol) AS symbol, traded_at, quantity, lower(trim(side)) AS side
  FROM stock_trades ORDER BY trade_id
), a AS (
  SELECT symbol, CAST(traded_at AS DATE) AS trade_date,
         CAST(sum(CASE WHEN side = 'buy' THEN quantity ELSE 0 END) AS BIGINT) AS buy_quantity,
         CAST(sum(CASE WHEN side = 'sell' THEN quantity ELSE 0 END) AS BIGINT) AS sell_quantity
  FROM t WHERE side IN ('buy', 'sell') AND quantity IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN buy_quantity + sell_quantity <> 0
          THEN (buy_quantity - sell_quantity) / (buy_quantity + sell_quantity) END AS imbalance
FROM a
"""

TRADE_BAR_RECONCILIATION_SQL = """
WITH t AS (
  SELECT DISTINCT ON (trade_id) trade_id, trim(symbol) AS symbol, CAST(traded_at AS DATE) AS trade_date, price
  FROM stock_trades ORDER BY trade_id
)
SELECT b.stock_code, b.trade_date, count(*) AS trades,
       count(*) FILTER (WHERE t.price < b.low OR t.price > b.high) AS outside,
       max(CASE WHEN t.price > b.high THEN (CAST(t.price AS DOUBLE) - CAST(b.high AS DOUBLE)) / CAST(b.high AS DOUBLE) * 100
                WHEN t.price < b.low THEN (CAST(b.low AS DOUBLE) - CAST(t.price AS DOUBLE)) / CAST(b.low AS DOUBLE) * 100 END)
         AS max_excess_pct
FROM t JOIN price_bars b ON t.symbol = b.stock_code AND t.trade_date = b.trade_date
WHERE b.low IS NOT NULL AND b.high IS NOT NULL
GROUP BY b.stock_code, b.trade_date
"""

TRADE_ACTIVITY_SESSIONS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (trade_id) trade_id, trim(symbol) AS symbol, traded_at, quantity
  FROM stock_trades ORDER BY trade_id
), f AS (
  SELECT *, CASE WHEN lag(traded_at) OVER w IS NULL OR traded_at - lag(traded_at) OVER w >= INTERVAL 5 MINUTE
                 THEN 1 ELSE 0 END AS s
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY traded_at)
), g AS (
  SELECT *, sum(s) OVER (PARTITION BY symbol ORDER BY traded_at ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT symbol, min(traded_at) AS session_start, max(traded_at) AS session_end, count(*) AS trades,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS volume
FROM g GROUP BY symbol, sid
"""

INTRADAY_MINUTE_BARS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (trade_id) trade_id, trim(symbol) AS symbol, traded_at, price, quantity
  FROM stock_trades ORDER BY trade_id
)
SELECT symbol, date_trunc('minute', traded_at) AS minute_start,
       arg_min(price, (traded_at, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, trade_id)) AS close, CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS trades
FROM t WHERE quantity IS NOT NULL GROUP BY ALL
"""
