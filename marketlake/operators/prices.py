"""Price analytics over stored daily bars.

Every function takes the bars table (and dimensions where needed) as
DataFrames and answers for all stocks at once.  Per-stock windows are
partitioned by ``stock_code``; a stock has one bar per trading day, so a
window partition is bounded by the length of the calendar, not by the size
of the table.  Point-in-time lookups (latest bar, bar as of a cutoff) are
aggregations with ``max_by`` so they combine map-side instead of sorting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import nullif_zero, pct_change

BAR_COLUMNS = ["stock_code", "trade_date", "open", "high", "low", "close", "volume"]


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def valid_closes(bars: DataFrame) -> DataFrame:
    """Bars whose close is a usable price (non-NULL and positive)."""
    return bars.where(F.col("close") > 0)


def daily_change(bars: DataFrame) -> DataFrame:
    """Change of every bar's close against the stock's previous valid close, however old.

    Bars with a NULL or non-positive close are dropped before the look-back, so
    a suspended or broken day never becomes anyone's previous close.  A stock's
    first remaining bar has no predecessor and gives no row.
    """
    w = Window.partitionBy("stock_code").orderBy("trade_date")
    with_prev = valid_closes(bars).select(
        "stock_code", "trade_date", "close", "volume", F.lag("close").over(w).alias("prev_close")
    )
    return with_prev.where(F.col("prev_close").isNotNull()).select(
        "stock_code",
        "trade_date",
        "close",
        "prev_close",
        (F.col("close") - F.col("prev_close")).cast("decimal(10,2)").alias("change_amount"),
        pct_change("close", "prev_close").alias("change_percent"),
        "volume",
    )


def changes_on(bars: DataFrame, day: Column) -> DataFrame:
    """``daily_change`` restricted to one day, without a window over the history.

    The previous valid close is an aggregate (``max_by`` over earlier days), so
    the history is scanned once with map-side combining and never sorted.
    """
    valid = valid_closes(bars)
    today = valid.where(F.col("trade_date") == day).select("stock_code", "trade_date", "close", "volume")
    prev = (
        valid.where(F.col("trade_date") < day)
        .groupBy("stock_code")
        .agg(F.max_by("close", "trade_date").alias("prev_close"))
    )
    return today.join(prev, "stock_code").select(
        "stock_code",
        "trade_date",
        "close",
        "prev_close",
        (F.col("close") - F.col("prev_close")).cast("decimal(10,2)").alias("change_amount"),
        pct_change("close", "prev_close").alias("change_percent"),
        "volume",
    )


def latest_price(bars: DataFrame) -> DataFrame:
    """Each stock's most recent stored bar, whatever its prices.

    One ``max_by`` per column over the (unique per stock) trade date keeps the
    aggregation buffers fixed-width, so it runs as a hash aggregate.
    """
    cols = [F.max("trade_date").alias("trade_date")] + [
        F.max_by(c, "trade_date").alias(c) for c in BAR_COLUMNS[2:]
    ]
    return bars.groupBy("stock_code").agg(*cols)


def price_on_date(bars: DataFrame, dates: Iterable) -> DataFrame:
    """Stored bars of every stock on each requested exact date."""
    wanted = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in dates]
    return bars.where(F.col("trade_date").isin(wanted)).select(*BAR_COLUMNS)


def price_range(bars: DataFrame, start_date, end_date) -> DataFrame:
    """Every stock's bars between two dates inclusive, ordered by stock then date."""
    return (
        bars.where(F.col("trade_date").between(_date(start_date), _date(end_date)))
        .select(*BAR_COLUMNS)
        .orderBy("stock_code", "trade_date")
    )


def price_asof(bars: DataFrame, as_of, days: int = 30, lookback_factor: int = 2) -> DataFrame:
    """Last bar on or before ``as_of - lookback_factor * days`` for every stock."""
    cutoff = F.date_sub(_date(as_of), lookback_factor * days)
    return (
        bars.where(F.col("trade_date") <= cutoff)
        .groupBy("stock_code")
        .agg(F.max("trade_date").alias("trade_date"), F.max_by("close", "trade_date").alias("close"))
    )


def period_return(bars: DataFrame, as_of, days: int = 30, lookback_factor: int = 2) -> DataFrame:
    """Percent return from the close about ``days`` ago to the latest close.

    "About N days ago" is the last bar on or before ``as_of - 2N`` calendar days.
    Both ends come from one grouped pass: two ``max_by`` aggregates, the second
    ordered only over bars on or before the cutoff.
    """
    as_of_c = _date(as_of)
    cutoff = F.date_sub(as_of_c, lookback_factor * days)
    before_cutoff = F.when(F.col("trade_date") <= cutoff, F.col("trade_date"))
    out = (
        bars.where(F.col("trade_date") <= as_of_c)
        .groupBy("stock_code")
        .agg(
            F.max("trade_date").alias("latest_date"),
            F.max_by("close", "trade_date").alias("latest_close"),
            F.max(before_cutoff).alias("previous_date"),
            F.max_by("close", before_cutoff).alias("previous_close"),
        )
    ).where(
        F.col("previous_date").isNotNull()
        & F.col("latest_close").isNotNull()
        & F.col("previous_close").isNotNull()
        & (F.col("previous_close") != 0)
    )
    return out.withColumn(
        "return_pct", pct_change("latest_close", "previous_close").cast("double")
    )


def volatility(bars: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Mean and population standard deviation of simple percent returns over the last ``days`` bars.

    Bars are rows, not calendar days.  The row cut is a per-stock top-k
    (``row_number <= days``), which Spark evaluates as a group limit before
    the returns are taken.  Not annualised.
    """
    usable = bars.where(
        (F.col("trade_date") <= _date(as_of)) & F.col("close").isNotNull() & (F.col("close") != 0)
    )
    recent = Window.partitionBy("stock_code").orderBy(F.col("trade_date").desc())
    taken = usable.select("stock_code", "trade_date", "close", F.row_number().over(recent).alias("rn")).where(
        F.col("rn") <= days
    )
    w = Window.partitionBy("stock_code").orderBy("trade_date")
    c = F.col("close").cast("double")
    prev = F.lag(c).over(w)
    returns = taken.select("stock_code", ((c - prev) / prev * 100).alias("r"))
    return (
        returns.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_prices"),
            F.round(F.avg("r"), 2).alias("mean_return"),
            F.round(F.stddev_pop("r"), 2).alias("volatility"),
        )
        .where(F.col("n_prices") >= 2)
    )


def volume_stats(bars: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Truncated mean, minimum and maximum daily volume over the last ``days`` calendar days.

    Every stock in the table gets a row; a statistic of 0, or a stock with no
    bar in the window, is NULL.
    """
    as_of_c = _date(as_of)
    in_window = F.col("trade_date").between(F.date_sub(as_of_c, days), as_of_c)
    vol = F.when(in_window, F.col("volume"))
    agg = bars.groupBy("stock_code").agg(
        F.sum(vol).alias("total"),
        F.count(vol).alias("n"),
        F.min(vol).alias("min_volume"),
        F.max(vol).alias("max_volume"),
    )
    avg = F.when(F.col("n") > 0, F.call_function("div", F.col("total"), F.col("n")))
    return agg.select(
        "stock_code",
        nullif_zero(avg).cast("bigint").alias("avg_volume"),
        nullif_zero(F.col("min_volume")).alias("min_volume"),
        nullif_zero(F.col("max_volume")).alias("max_volume"),
    )


def market_summary(stocks: DataFrame, trades: DataFrame, bars: DataFrame) -> DataFrame:
    """One row: registered stocks, recorded transactions and the latest bar date.

    The three global aggregates are stacked and folded into one row, so each
    table is scanned once with partial aggregation and nothing is joined.
    """
    null_long = F.lit(None).cast("bigint")
    null_date = F.lit(None).cast("date")
    parts = (
        stocks.agg(F.count(F.lit(1)).alias("stock_count"), null_long.alias("transaction_count"),
                   null_date.alias("latest_price_date"))
        .unionByName(trades.agg(null_long.alias("stock_count"), F.count(F.lit(1)).alias("transaction_count"),
                                null_date.alias("latest_price_date")))
        .unionByName(bars.agg(null_long.alias("stock_count"), null_long.alias("transaction_count"),
                              F.max("trade_date").alias("latest_price_date")))
    )
    return parts.agg(
        F.max("stock_count").alias("stock_count"),
        F.max("transaction_count").alias("transaction_count"),
        F.max("latest_price_date").alias("latest_price_date"),
    )


def list_stocks(stocks: DataFrame, n: int | None = None) -> DataFrame:
    """Registered stocks ordered by code; with ``n``, only the first ``n`` (a top-k)."""
    out = stocks.select("stock_code", "stock_name", "market", "industry", "list_date").orderBy("stock_code")
    return out.limit(n) if n is not None else out


def stock_lookup(stocks: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Code, name and registration time of the requested stocks; unknown codes give nothing."""
    return stocks.where(F.col("stock_code").isin(list(dict.fromkeys(codes)))).select(
        "stock_code", "stock_name", "created_at"
    )


def _movers_on_latest_day(bars: DataFrame, stocks: DataFrame, limit: int, descending: bool) -> DataFrame:
    day = bars.agg(F.max("trade_date")).scalar()
    current = bars.where(F.col("trade_date") == day).select("stock_code", F.col("close").alias("current_price"))
    previous = (
        bars.where(F.col("trade_date") < day)
        .groupBy("stock_code")
        .agg(F.max_by("close", "trade_date").alias("previous_price"))
    )
    names = stocks.select("stock_code", "stock_name")
    moves = current.join(previous, "stock_code").join(names, "stock_code").select(
        "stock_code",
        "stock_name",
        "current_price",
        "previous_price",
        pct_change("current_price", "previous_price").alias("return_pct"),
    )
    key = F.col("return_pct").desc_nulls_last() if descending else F.col("return_pct").asc_nulls_last()
    top = moves.orderBy(key, F.col("stock_code")).limit(limit)
    # The rank is numbered on the at most ``limit`` rows that survived the top-k.
    rank = F.row_number().over(Window.orderBy(key, F.col("stock_code"))).alias("rank")
    return top.select(rank, "stock_code", "stock_name", "current_price", "previous_price", "return_pct")


def top_gainers(bars: DataFrame, stocks: DataFrame, limit: int = 10) -> DataFrame:
    """Largest percent changes on the market's latest bar date (listed stocks only)."""
    return _movers_on_latest_day(bars, stocks, limit, descending=True)


def top_losers(bars: DataFrame, stocks: DataFrame, limit: int = 10) -> DataFrame:
    """Most negative percent changes on the market's latest bar date (listed stocks only)."""
    return _movers_on_latest_day(bars, stocks, limit, descending=False)


def recent_transactions(trades: DataFrame, symbol: str | None = None, limit: int = 100) -> DataFrame:
    """The newest ``limit`` trades, for one symbol (exact match) or for all."""
    if symbol is not None:
        trades = trades.where(F.col("symbol") == symbol)
    return (
        trades.select("trade_id", "symbol", "traded_at", "price", "quantity", "side")
        .orderBy(F.col("traded_at").desc(), F.col("trade_id").desc())
        .limit(limit)
    )


def daily_with_basic(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Every stored bar with the stock's name, market and industry attached (left join)."""
    basic = stocks.select("stock_code", "stock_name", "market", "industry")
    return bars.join(basic, "stock_code", "left").select(
        "stock_code", "stock_name", "market", "industry", "trade_date",
        "open", "high", "low", "close", "volume", "sector_code",
    )


def moving_averages(bars: DataFrame, lengths: tuple[int, ...] = (5, 20, 60)) -> DataFrame:
    """Simple moving averages of close over the last k remaining bars (rows), NULL until k exist."""
    usable = bars.where(F.col("close").isNotNull() & (F.col("close") != 0))
    base = Window.partitionBy("stock_code").orderBy("trade_date")
    cols = []
    for k in lengths:
        frame = base.rowsBetween(-(k - 1), Window.currentRow)
        cols.append(
            F.when(F.count("close").over(frame) >= k, F.avg(F.col("close").cast("double")).over(frame)).alias(f"ma_{k}")
        )
    return usable.select("stock_code", "trade_date", *cols)


def rolling_volatility(bars: DataFrame, window: int = 20) -> DataFrame:
    """Trailing population volatility of the last ``window`` simple percent returns, per bar."""
    usable = bars.where(F.col("close").isNotNull() & (F.col("close") != 0))
    w = Window.partitionBy("stock_code").orderBy("trade_date")
    c = F.col("close").cast("double")
    prev = F.lag(c).over(w)
    returns = usable.select("stock_code", "trade_date", ((c - prev) / prev * 100).alias("r"))
    frame = w.rowsBetween(-(window - 1), Window.currentRow)
    return returns.select(
        "stock_code", "trade_date", F.count("r").over(frame).alias("n"), F.stddev_pop("r").over(frame).alias("vol")
    ).where(F.col("n") >= window).drop("n")


def price_reaction(bars: DataFrame, reports: DataFrame, days: int = 5) -> DataFrame:
    """Price change from the last bar on or before each report to the ``days``-th bar after it.

    ``reports`` has ``stock_code`` and ``report_date``; its other columns are kept.  Reports
    before a stock's first valid close give no row; the reaction is NULL while too few bars follow.
    """
    in_order = Window.partitionBy("stock_code").orderBy("trade_date")
    bar = F.struct(
        F.col("trade_date").alias("base_date"), F.col("close").alias("base_close"),
        F.lead("trade_date", days).over(in_order).alias("after_date"), F.lead("close", days).over(in_order).alias("after_close"),
    )
    priced = valid_closes(bars).select("stock_code", F.col("trade_date").alias("day"), bar.alias("bar"))
    told = reports.select("stock_code", F.col("report_date").alias("day"), F.struct(*reports.columns).alias("report"))
    # On the day itself the bar comes first.
    line = Window.partitionBy("stock_code").orderBy("day", F.col("report").isNotNull())
    both = priced.unionByName(told, allowMissingColumns=True).withColumn("bar", F.last("bar", ignorenulls=True).over(line))
    return both.where("report is not null and report.report_date is not null and bar is not null").select(
        "report.*", "bar.*", pct_change("bar.after_close", "bar.base_close", precision=20).alias("reaction_pct")
    )


def stock_monthly_bars(bars: DataFrame) -> DataFrame:
    """Calendar-month bars per stock from daily bars with a usable close."""
    return (
        valid_closes(bars)
        .groupBy("stock_code", F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.min_by("open", "trade_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "trade_date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
    )


def volume_leaders(bars: DataFrame, stocks: DataFrame, n: int = 20) -> DataFrame:
    """Each trading day's ``n`` stocks with the largest volume (a per-day top-k)."""
    w = Window.partitionBy("trade_date").orderBy(F.col("volume").desc(), F.col("stock_code"))
    ranked = bars.where(F.col("volume") > 0).select(
        "trade_date", "stock_code", "volume", "close", F.row_number().over(w).alias("rank")
    ).where(F.col("rank") <= n)
    names = stocks.select("stock_code", "stock_name")
    return ranked.join(names, "stock_code", "left").select(
        "trade_date", F.col("rank").cast("int").alias("rank"), "stock_code",
        F.coalesce("stock_name", "stock_code").alias("name"), "volume", "close",
    )


def bar_rules() -> list[tuple[str, Column]]:
    """Sanity rules for a stored bar: (issue, condition).  A comparison with NULL is not a breach."""
    return [
        ("null_open", F.col("open").isNull()),
        ("null_high_low", F.col("high").isNull() | F.col("low").isNull()),
        ("null_close", F.col("close").isNull()),
        ("zero_close", F.col("close") <= 0),
        ("zero_volume", F.col("volume") <= 0),
        ("high_below_low", F.col("high") < F.col("low")),
        ("open_outside", (F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))),
        ("close_outside", (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))),
    ]


def bar_consistency_audit(bars: DataFrame) -> DataFrame:
    """One row per (bar, broken rule); a narrow per-row check with no shuffle."""
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in bar_rules()])
    return (
        bars.select("stock_code", "trade_date", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def market_days(bars: DataFrame) -> DataFrame:
    """Distinct bar dates of any stock, numbered in order.

    The result has one row per calendar day with data, so it is bounded by the
    calendar; numbering it in a single ordered window is cheap.
    """
    days = bars.select("trade_date").distinct()
    return days.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day_index"))


def stock_gap_audit(bars: DataFrame) -> DataFrame:
    """Market days each stock lacks between its first and last bar, and its longest run of them.

    Market days are numbered once; a stock's gap between two consecutive bars
    is then the difference of their numbers minus one, so no calendar is
    expanded per stock.  The calendar has one row per day, so it is broadcast.
    """
    indexed = bars.select("stock_code", "trade_date").join(F.broadcast(market_days(bars)), "trade_date")
    w = Window.partitionBy("stock_code").orderBy("trade_date")
    gaps = indexed.select(
        "stock_code", "trade_date", "day_index",
        (F.col("day_index") - F.lag("day_index").over(w) - 1).alias("gap"),
    )
    return gaps.groupBy("stock_code").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("bigint").alias("missing_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_run"),
    )


# Reference SQL (DuckDB) for the queries above.  Ratios are rounded half away
# from zero in integers: for d > 0, round(n / d) = sign(n) * ((2|n| + d) // 2d).

DAILY_CHANGE_SQL = """
WITH v AS (
  SELECT stock_code, trade_date, close, volume,
         lag(close) OVER (PARTITION BY stock_code ORDER BY trade_date) AS prev_close
  FROM price_bars WHERE close > 0
), c AS (
  SELECT *, CAST(round(close * 100) AS HUGEINT) - CAST(round(prev_close * 100) AS HUGEINT) AS a,
         CAST(round(prev_close * 100) AS HUGEINT) AS p
  FROM v WHERE prev_close IS NOT NULL
)
SELECT stock_code, trade_date, close, prev_close, CAST(close - prev_close AS DECIMAL(10,2)) AS change_amount,
       CAST(sign(a) * ((2 * abs(a) * 10000 + p) // (2 * p)) AS DOUBLE) / 100 AS change_percent, volume
FROM c
"""

LATEST_PRICE_SQL = """
SELECT stock_code, trade_date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC) AS rn FROM price_bars
) WHERE rn = 1
"""

PRICE_ON_DATE_SQL = """
SELECT stock_code, trade_date, open, high, low, close, volume FROM price_bars
WHERE trade_date IN (DATE '2026-03-31', DATE '2025-06-30', DATE '2024-02-29')
"""

PRICE_RANGE_SQL = """
SELECT stock_code, trade_date, open, high, low, close, volume FROM price_bars
WHERE trade_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'
ORDER BY stock_code, trade_date
"""

PRICE_ASOF_SQL = """
SELECT stock_code, trade_date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC) AS rn FROM price_bars
  WHERE trade_date <= DATE '2026-03-31' - INTERVAL 60 DAY
) WHERE rn = 1
"""

PERIOD_RETURN_SQL = """
WITH l AS (
  SELECT stock_code, trade_date AS latest_date, close AS latest_close FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC) AS rn
    FROM price_bars WHERE trade_date <= DATE '2026-03-31') WHERE rn = 1
), p AS (
  SELECT stock_code, trade_date AS previous_date, close AS previous_close FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC) AS rn
    FROM price_bars WHERE trade_date <= DATE '2026-03-31' - INTERVAL 60 DAY) WHERE rn = 1
), j AS (
  SELECT l.*, p.previous_date, p.previous_close,
         CAST(round(latest_close * 100) AS HUGEINT) - CAST(round(previous_close * 100) AS HUGEINT) AS a,
         CAST(round(previous_close * 100) AS HUGEINT) AS d
  FROM l JOIN p USING (stock_code)
  WHERE latest_close IS NOT NULL AND previous_close IS NOT NULL AND previous_close <> 0
)
SELECT stock_code, latest_date, latest_close, previous_date, previous_close,
       CAST(sign(a) * sign(d) * ((2 * abs(a) * 10000 + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 AS return_pct
FROM j
"""

VOLATILITY_SQL = """
WITH t AS (
  SELECT stock_code, trade_date, CAST(close AS DOUBLE) AS c FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC) AS rn
    FROM price_bars WHERE trade_date <= DATE '2026-03-31' AND close IS NOT NULL AND close <> 0
  ) WHERE rn <= 30
), r AS (
  SELECT stock_code, (c - lag(c) OVER w) / lag(c) OVER w * 100 AS r
  FROM t WINDOW w AS (PARTITION BY stock_code ORDER BY trade_date)
)
SELECT stock_code, CAST(count(*) AS INTEGER) AS n_prices, round(avg(r), 2) AS mean_return,
       round(stddev_pop(r), 2) AS volatility
FROM r GROUP BY stock_code HAVING count(*) >= 2
"""

VOLUME_STATS_SQL = """
WITH a AS (
  SELECT stock_code,
         sum(volume) FILTER (WHERE trade_date BETWEEN DATE '2026-03-31' - INTERVAL 30 DAY AND DATE '2026-03-31') AS s,
         count(volume) FILTER (WHERE trade_date BETWEEN DATE '2026-03-31' - INTERVAL 30 DAY AND DATE '2026-03-31') AS n,
         min(volume) FILTER (WHERE trade_date BETWEEN DATE '2026-03-31' - INTERVAL 30 DAY AND DATE '2026-03-31') AS mn,
         max(volume) FILTER (WHERE trade_date BETWEEN DATE '2026-03-31' - INTERVAL 30 DAY AND DATE '2026-03-31') AS mx
  FROM price_bars GROUP BY stock_code
)
SELECT stock_code, nullif(CAST(CASE WHEN n > 0 THEN s // n END AS BIGINT), 0) AS avg_volume,
       nullif(mn, 0) AS min_volume, nullif(mx, 0) AS max_volume
FROM a
"""

MARKET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM listed_stocks) AS stock_count,
       (SELECT count(*) FROM stock_trades) AS transaction_count,
       (SELECT max(trade_date) FROM price_bars) AS latest_price_date
"""

LIST_STOCKS_SQL = """
SELECT stock_code, stock_name, market, industry, list_date FROM listed_stocks ORDER BY stock_code
"""

STOCK_LOOKUP_SQL = """
SELECT stock_code, stock_name, created_at FROM listed_stocks
WHERE stock_code IN ('1050', '1100', '1101', '1187', '9999')
"""

_MOVERS_SQL = """
WITH d AS (SELECT max(trade_date) AS day FROM price_bars),
cur AS (SELECT b.stock_code, b.close AS current_price FROM price_bars b, d WHERE b.trade_date = d.day),
prev AS (
  SELECT stock_code, close AS previous_price FROM (
    SELECT b.*, row_number() OVER (PARTITION BY stock_code ORDER BY trade_date DESC) AS rn
    FROM price_bars b, d WHERE b.trade_date < d.day) WHERE rn = 1
), j AS (
  SELECT c.stock_code, s.stock_name, c.current_price, p.previous_price,
         CAST(round(current_price * 100) AS HUGEINT) - CAST(round(previous_price * 100) AS HUGEINT) AS a,
         CAST(round(previous_price * 100) AS HUGEINT) AS q
  FROM cur c JOIN prev p USING (stock_code) JOIN listed_stocks s USING (stock_code)
), r AS (
  SELECT stock_code, stock_name, current_price, previous_price,
         CASE WHEN q <> 0 THEN CAST(sign(a) * sign(q) * ((2 * abs(a) * 10000 + abs(q)) // (2 * abs(q))) AS DOUBLE) / 100 END
           AS return_pct
  FROM j
)
SELECT CAST(row_number() OVER (ORDER BY return_pct {order} NULLS LAST, stock_code) AS INTEGER) AS rank,
       stock_code, stock_name, current_price, previous_price, return_pct
FROM r ORDER BY rank LIMIT 10
"""

TOP_GAINERS_SQL = _MOVERS_SQL.format(order="DESC")
TOP_LOSERS_SQL = _MOVERS_SQL.format(order="ASC")

RECENT_TRANSACTIONS_SQL = """
SELECT trade_id, symbol, traded_at, price, quantity, side FROM stock_trades
ORDER BY traded_at DESC, trade_id DESC LIMIT 100
"""

DAILY_WITH_BASIC_SQL = """
SELECT b.stock_code, s.stock_name, s.market, s.industry, b.trade_date, b.open, b.high, b.low, b.close,
       b.volume, b.sector_code
FROM price_bars b LEFT JOIN listed_stocks s USING (stock_code)
"""

MOVING_AVERAGES_SQL = """
SELECT stock_code, trade_date,
  CASE WHEN count(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 5
       THEN avg(CAST(close AS DOUBLE)) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma_5,
  CASE WHEN count(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 20
       THEN avg(CAST(close AS DOUBLE)) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
  CASE WHEN count(close) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 60
       THEN avg(CAST(close AS DOUBLE)) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS ma_60
FROM price_bars WHERE close IS NOT NULL AND close <> 0
WINDOW w AS (PARTITION BY stock_code ORDER BY trade_date)
"""

ROLLING_VOLATILITY_SQL = """
WITH r AS (
  SELECT stock_code, trade_date,
         (CAST(close AS DOUBLE) - lag(CAST(close AS DOUBLE)) OVER w) / lag(CAST(close AS DOUBLE)) OVER w * 100 AS r
  FROM price_bars WHERE close IS NOT NULL AND close <> 0
  WINDOW w AS (PARTITION BY stock_code ORDER BY trade_date)
), s AS (
  SELECT stock_code, trade_date,
         count(r) OVER (PARTITION BY stock_code ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n,
         stddev_pop(r) OVER (PARTITION BY stock_code ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol
  FROM r
)
SELECT stock_code, trade_date, vol FROM s WHERE n >= 20
"""

STOCK_MONTHLY_BARS_SQL = """
SELECT stock_code, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) AS close, sum(volume) AS volume, count(*) AS bars
FROM price_bars WHERE close > 0 GROUP BY ALL
"""

VOLUME_LEADERS_SQL = """
SELECT trade_date, CAST(rank AS INTEGER) AS rank, stock_code, coalesce(s.stock_name, stock_code) AS name, volume, close
FROM (
  SELECT trade_date, stock_code, volume, close,
         row_number() OVER (PARTITION BY trade_date ORDER BY volume DESC, stock_code) AS rank
  FROM price_bars WHERE volume > 0
) LEFT JOIN listed_stocks s USING (stock_code)
WHERE rank <= 20
"""

BAR_CONSISTENCY_AUDIT_SQL = """
SELECT stock_code, trade_date, issue FROM (
  SELECT stock_code, trade_date, unnest([
    CASE WHEN open IS NULL THEN 'null_open' END,
    CASE WHEN high IS NULL OR low IS NULL THEN 'null_high_low' END,
    CASE WHEN close IS NULL THEN 'null_close' END,
    CASE WHEN close <= 0 THEN 'zero_close' END,
    CASE WHEN volume <= 0 THEN 'zero_volume' END,
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN open < low OR open > high THEN 'open_outside' END,
    CASE WHEN close < low OR close > high THEN 'close_outside' END]) AS issue
  FROM price_bars
) WHERE issue IS NOT NULL
"""

STOCK_GAP_AUDIT_SQL = """
WITH d AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS ix FROM (SELECT DISTINCT trade_date FROM price_bars)),
b AS (SELECT p.stock_code, p.trade_date, d.ix FROM price_bars p JOIN d USING (trade_date)),
g AS (SELECT *, ix - lag(ix) OVER (PARTITION BY stock_code ORDER BY trade_date) - 1 AS gap FROM b)
SELECT stock_code, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_days, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_run
FROM g GROUP BY stock_code
"""
