"""Sector analytics: volume-weighted sector bars and industry mapping.

A stock belongs to a sector when its ``listed_stocks.industry`` text equals a
``sector_codes.name`` exactly (case and spaces matter); the code prefix stored
on daily bars is never used for this.  The industry -> sector mapping is a
join of two dimension tables (bounded by the number of stocks and sectors),
so Spark broadcasts it by file size and the bar table is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct_change, ratio_round
from marketlake.operators.prices import DAILY_CHANGE_SQL, _date

DEPOSITARY_RECEIPTS = "存託憑證"  # industry label of depositary receipts
PURGED_SECTOR_CODES = ("10", "17", "98")  # sector codes removed by the cleanup migration
UNMAPPED_CODE = "???"  # marker for an industry without a sector in previews

PRICE_COLUMNS = ("open", "high", "low", "close")


def industry_sector_map(stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Distinct (industry, sector_code) pairs where the industry text equals a sector name."""
    s = sectors.select(F.col("name").alias("industry"), F.col("code").alias("sector_code"))
    inds = stocks.where(F.col("industry").isNotNull() & (F.col("industry") != "")).select("industry")
    return inds.join(s, "industry").distinct()


def industry_mapping_audit(stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Every distinct non-blank industry with its sector code, flagged mapped or unmapped."""
    s = sectors.select(F.col("name").alias("industry"), F.col("code").alias("sector_code"))
    inds = stocks.where(F.col("industry").isNotNull() & (F.col("industry") != "")).select("industry").distinct()
    return inds.join(s, "industry", "left").select(
        "industry", "sector_code", F.col("sector_code").isNotNull().alias("is_mapped")
    )


def distinct_industries(stocks: DataFrame) -> DataFrame:
    """Sorted distinct non-blank industries, as stored."""
    return (
        stocks.where(F.col("industry").isNotNull() & (F.col("industry") != ""))
        .select("industry")
        .distinct()
        .orderBy("industry")
    )


def stock_sectors(stocks: DataFrame, sectors: DataFrame, exclude_industries: tuple[str, ...] = ()) -> DataFrame:
    """(stock_code, sector_code) for stocks whose industry names a sector exactly."""
    s = sectors.select(F.col("name").alias("industry"), F.col("code").alias("sector_code"))
    st = stocks.where(F.col("industry").isNotNull() & (F.col("industry") != ""))
    if exclude_industries:
        st = st.where(~F.col("industry").isin(*exclude_industries))
    return st.select("stock_code", "industry").join(s, "industry").select("stock_code", "sector_code")


def _vwap(price: str) -> Column:
    # A NULL price adds nothing to the numerator while its volume stays in the denominator.
    num = F.sum(F.coalesce(F.col(price) * F.col("volume"), F.lit(0)).cast("decimal(38,2)"))
    return num


def sector_vwap_bars(bars: DataFrame, membership: DataFrame) -> DataFrame:
    """Volume-weighted O/H/L/C, volume, amount and stock count per (sector, day).

    Sums are exact decimals combined map-side; the quotient is rounded half
    away from zero in integers.
    """
    # The bars' own code-prefix column is not a sector and is dropped before the join.
    j = bars.select("stock_code", "trade_date", *PRICE_COLUMNS, "volume").join(membership, "stock_code")
    agg = j.groupBy("sector_code", "trade_date").agg(
        *[_vwap(p).alias(f"n_{p}") for p in PRICE_COLUMNS],
        F.sum("volume").alias("volume"),
        F.countDistinct("stock_code").alias("trades"),
    )
    prices = [
        ratio_round(F.col(f"n_{p}"), F.col("volume"), num_scale=2, den_scale=0, out_scale=2).alias(f"{p}_price")
        for p in PRICE_COLUMNS
    ]
    return agg.select(
        "sector_code", "trade_date", *prices, "volume",
        F.col("volume").cast("decimal(20,2)").alias("amount"), F.col("trades").cast("bigint").alias("trades"),
    )


def _with_change(bars: DataFrame, calendar_day: bool) -> DataFrame:
    w = Window.partitionBy("sector_code").orderBy("trade_date")
    prev = F.lag("close_price").over(w)
    prev_date = F.lag("trade_date").over(w)
    if calendar_day:
        prev = F.when(F.date_add(prev_date, 1) == F.col("trade_date"), prev)
    out = bars.withColumn("prev_close", prev)
    return out.select(
        "sector_code", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume",
        F.when(F.col("prev_close") != 0, pct_change("close_price", "prev_close")).alias("change_pct"),
        "amount", "trades",
    )


def daily_sector_bars(bars: DataFrame, stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sector bars per day with change against the previous *calendar* day.

    Bars need volume > 0; the change is NULL on Mondays and after holidays,
    because the previous calendar day has no sector bar.
    """
    membership = stock_sectors(stocks, sectors)
    return _with_change(sector_vwap_bars(bars.where(F.col("volume") > 0), membership), calendar_day=True)


def rebuild_sector_history(bars: DataFrame, stocks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Full sector-bar history with change against each sector's previous stored bar.

    Bars need volume > 0 and close > 0; depositary receipts are excluded.
    """
    membership = stock_sectors(stocks, sectors, exclude_industries=(DEPOSITARY_RECEIPTS,))
    usable = bars.where((F.col("volume") > 0) & (F.col("close") > 0))
    return _with_change(sector_vwap_bars(usable, membership), calendar_day=False)


def sector_daily(sector_bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Every sector bar with its sector name (left join)."""
    names = sectors.select(F.col("code").alias("sector_code"), F.col("name").alias("sector_name"))
    return sector_bars.join(names, "sector_code", "left").select(
        "sector_code", "sector_name", "trade_date", "open_price", "high_price", "low_price", "close_price",
        "volume", "amount", "change_pct",
    )


def sector_vwap_preview(bars: DataFrame, stocks: DataFrame, sectors: DataFrame, trade_date="2026-03-31") -> DataFrame:
    """Dry-run preview for one day: close VWAP, volume and stock count per industry.

    The empty industry is its own group; industries without a sector show '???'.
    """
    day = bars.where((F.col("trade_date") == _date(trade_date)) & (F.col("volume") > 0))
    st = stocks.where(F.col("industry").isNotNull()).select("stock_code", "industry")
    agg = day.join(st, "stock_code").groupBy("industry").agg(
        F.sum(F.coalesce(F.col("close") * F.col("volume"), F.lit(0)).cast("decimal(38,2)")).alias("n"),
        F.sum("volume").alias("volume"),
        F.countDistinct("stock_code").alias("stocks"),
    )
    codes = sectors.select(F.col("name").alias("industry"), F.col("code").alias("sector_code"))
    return (
        agg.join(codes, "industry", "left")
        .select(
            "industry",
            ratio_round(F.col("n"), F.col("volume"), num_scale=2, den_scale=0, out_scale=4, precision=20).alias("vwap"),
            "volume",
            F.col("stocks").cast("bigint").alias("stocks"),
            F.coalesce("sector_code", F.lit(UNMAPPED_CODE)).alias("sector_code"),
        )
        .orderBy(F.col("volume").desc(), "industry")
    )


def recode_industry(stocks: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rewrite exact industry labels (depositary receipts become 'ETF' by default)."""
    mapping = mapping or {DEPOSITARY_RECEIPTS: "ETF"}
    col = F.col("industry")
    expr = None
    for old, new in mapping.items():
        expr = (F.when(col == old, F.lit(new)) if expr is None else expr.when(col == old, F.lit(new)))
    return stocks.withColumn("industry", expr.otherwise(col))


def purge_sectors(frame: DataFrame, column: str, codes=PURGED_SECTOR_CODES) -> DataFrame:
    """Drop rows whose sector code is one of ``codes`` (NULL codes are kept)."""
    return frame.where(~F.coalesce(F.col(column).isin(*codes), F.lit(False)))


def industry_dimension(sectors: DataFrame, run_time) -> DataFrame:
    """Industry dimension rebuilt from the (cleaned) sector codes."""
    return sectors.select("code", "name", F.lit(run_time).cast("timestamp_ntz").alias("updated_at"))


def sector_breadth(changes: DataFrame, membership: DataFrame) -> DataFrame:
    """Advancers, decliners and unchanged stocks per (sector, day) with a breadth ratio."""
    j = changes.join(membership, "stock_code")
    agg = j.groupBy("sector_code", "trade_date").agg(
        F.count_if(F.col("change_percent") > 0).alias("advancers"),
        F.count_if(F.col("change_percent") < 0).alias("decliners"),
        F.count_if(F.col("change_percent") == 0).alias("unchanged"),
    )
    total = F.col("advancers") + F.col("decliners") + F.col("unchanged")
    return agg.where(total > 0).select(
        "sector_code", "trade_date", "advancers", "decliners", "unchanged",
        ((F.col("advancers") - F.col("decliners")) / total).alias("breadth"),
    )


def sector_relative_strength(changes: DataFrame, membership: DataFrame, sector_bars: DataFrame) -> DataFrame:
    """Each stock's daily change against its sector's change on the same day."""
    sec = sector_bars.select("sector_code", "trade_date", F.col("change_pct").alias("sector_change_pct"))
    j = changes.join(membership, "stock_code").join(sec, ["sector_code", "trade_date"])
    return j.select(
        "stock_code", "trade_date", "sector_code",
        F.col("change_percent").alias("stock_change_pct"),
        "sector_change_pct",
        (F.col("change_percent") - F.col("sector_change_pct")).cast("decimal(10,2)").alias("relative_pct"),
    )


def sector_momentum_rank(sector_bars: DataFrame, sectors: DataFrame, window: int = 20) -> DataFrame:
    """Rank each day's sectors by their return over the last ``window`` bars, best first, ties by code."""
    past = F.lag("close_price", window).over(Window.partitionBy("sector_code").orderBy("trade_date"))
    momentum = sector_bars.select("trade_date", "sector_code", pct_change("close_price", past, precision=20).alias("momentum_pct"))
    best = Window.partitionBy("trade_date").orderBy(F.col("momentum_pct").desc(), "sector_code")
    ranked = momentum.where("momentum_pct is not null").withColumn("rank", F.row_number().over(best))
    names = sectors.select(F.col("code").alias("sector_code"), F.col("name").alias("sector_name"))
    return ranked.join(names, "sector_code", "left").select("trade_date", "sector_code", "sector_name", "momentum_pct", "rank")


PAIR_MOMENTS_SCHEMA = (
    "sector_a string, sector_b string, n long, sa double, sb double, saa double, sbb double, sab double, "
    "min_a double, max_a double, min_b double, max_b double"
)


def _pair_moments(codes: list[str]):
    """Per task: sums over the task's days for every sector pair, from a days x sectors matrix."""

    def run(batches):
        import numpy as np
        import pandas as pd

        k = len(codes)
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.array([[np.nan if v is None else v for v in row] for row in pdf["x"]], dtype=float).reshape(-1, k)
            m = ~np.isnan(x)
            mf = m.astype(float)
            x0 = np.where(m, x, 0.0)
            both = m[:, :, None] & m[:, None, :]
            xa = np.broadcast_to(x[:, :, None], both.shape)
            xb = np.broadcast_to(x[:, None, :], both.shape)
            part = {
                "n": mf.T @ mf,
                "sa": x0.T @ mf,
                "sb": mf.T @ x0,
                "saa": (x0 ** 2).T @ mf,
                "sbb": mf.T @ (x0 ** 2),
                "sab": x0.T @ x0,
                "min_a": np.where(both, xa, np.inf).min(axis=0),
                "max_a": np.where(both, xa, -np.inf).max(axis=0),
                "min_b": np.where(both, xb, np.inf).min(axis=0),
                "max_b": np.where(both, xb, -np.inf).max(axis=0),
            }
            if acc is None:
                acc = part
            else:
                for key in ("n", "sa", "sb", "saa", "sbb", "sab"):
                    acc[key] = acc[key] + part[key]
                for key in ("min_a", "min_b"):
                    acc[key] = np.minimum(acc[key], part[key])
                for key in ("max_a", "max_b"):
                    acc[key] = np.maximum(acc[key], part[key])
        if acc is None:
            return
        ia, ib = np.triu_indices(k, 1)
        keep = acc["n"][ia, ib] > 0
        ia, ib = ia[keep], ib[keep]
        if len(ia) == 0:
            return
        out = {"sector_a": [codes[i] for i in ia], "sector_b": [codes[j] for j in ib], "n": acc["n"][ia, ib].astype("int64")}
        for key in ("sa", "sb", "saa", "sbb", "sab", "min_a", "max_a", "min_b", "max_b"):
            out[key] = acc[key][ia, ib]
        yield pd.DataFrame(out)

    return run


def sector_return_correlation(sector_bars: DataFrame, sector_codes: list[str], min_days: int = 3) -> DataFrame:
    """Pearson correlation of daily change for every pair of sectors over their common days.

    Sector changes are pivoted to one row per day with one value per sector
    (``sector_codes`` is the fixed sector dimension).  Each task turns its days
    into per-pair sums (a Gram matrix computed with numpy), emitting one row
    per sector pair per task; a grouped sum combines the tasks.  The work is
    one pass over the days and no pair of data rows is ever formed.
    """
    codes = sorted(set(sector_codes))
    s = sector_bars.where(F.col("change_pct").isNotNull()).select(
        "sector_code", "trade_date", F.col("change_pct").cast("double").alias("x")
    )
    wide = s.groupBy("trade_date").pivot("sector_code", codes).agg(F.first("x"))
    days = wide.select(F.array(*[F.col(f"`{c}`") for c in codes]).alias("x"))
    moments = days.mapInPandas(_pair_moments(codes), PAIR_MOMENTS_SCHEMA)
    t = moments.groupBy("sector_a", "sector_b").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ("sa", "sb", "saa", "sbb", "sab")],
        F.min("min_a").alias("min_a"), F.max("max_a").alias("max_a"),
        F.min("min_b").alias("min_b"), F.max("max_b").alias("max_b"),
    )
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    var_a = n * F.col("saa") - F.col("sa") * F.col("sa")
    var_b = n * F.col("sbb") - F.col("sb") * F.col("sb")
    varying = (F.col("max_a") > F.col("min_a")) & (F.col("max_b") > F.col("min_b"))
    return t.where(F.col("n") >= min_days).select(
        "sector_a", "sector_b", F.col("n").alias("n_days"),
        F.when(varying, cov / F.sqrt(var_a * var_b)).alias("corr"),
    )


INDUSTRY_SECTOR_MAP_SQL = """
SELECT DISTINCT s.industry, c.code AS sector_code
FROM listed_stocks s JOIN sector_codes c ON s.industry = c.name
WHERE s.industry IS NOT NULL AND s.industry <> ''
"""

INDUSTRY_MAPPING_AUDIT_SQL = """
SELECT i.industry, c.code AS sector_code, c.code IS NOT NULL AS is_mapped
FROM (SELECT DISTINCT industry FROM listed_stocks WHERE industry IS NOT NULL AND industry <> '') i
LEFT JOIN sector_codes c ON i.industry = c.name
"""

DISTINCT_INDUSTRIES_SQL = """
SELECT DISTINCT industry FROM listed_stocks WHERE industry IS NOT NULL AND industry <> ''
ORDER BY industry COLLATE "C"
"""

_SECTOR_BARS_SQL = """
WITH m AS (
  SELECT s.stock_code, c.code AS sector_code FROM listed_stocks s JOIN sector_codes c ON s.industry = c.name
  WHERE s.industry IS NOT NULL AND s.industry <> '' {extra_industry}
), a AS (
  SELECT m.sector_code, b.trade_date,
         sum(coalesce(b.open * b.volume, 0)) AS n_open, sum(coalesce(b.high * b.volume, 0)) AS n_high,
         sum(coalesce(b.low * b.volume, 0)) AS n_low, sum(coalesce(b.close * b.volume, 0)) AS n_close,
         sum(b.volume) AS volume, count(DISTINCT b.stock_code) AS trades
  FROM price_bars b JOIN m USING (stock_code)
  WHERE b.volume > 0 {extra_bar}
  GROUP BY ALL
), r AS (
  SELECT sector_code, trade_date,
    CAST(sign(n_open) * ((2 * abs(CAST(n_open * 100 AS HUGEINT)) + volume) // (2 * volume)) AS DOUBLE) / 100 AS open_price,
    CAST(sign(n_high) * ((2 * abs(CAST(n_high * 100 AS HUGEINT)) + volume) // (2 * volume)) AS DOUBLE) / 100 AS high_price,
    CAST(sign(n_low) * ((2 * abs(CAST(n_low * 100 AS HUGEINT)) + volume) // (2 * volume)) AS DOUBLE) / 100 AS low_price,
    CAST(sign(n_close) * ((2 * abs(CAST(n_close * 100 AS HUGEINT)) + volume) // (2 * volume)) AS DOUBLE) / 100 AS close_price,
    volume, CAST(volume AS DECIMAL(20,2)) AS amount, CAST(trades AS BIGINT) AS trades
  FROM a
), p AS (
  SELECT *, lag(close_price) OVER w AS prev, lag(trade_date) OVER w AS prev_date
  FROM r WINDOW w AS (PARTITION BY sector_code ORDER BY trade_date)
), c AS (
  SELECT *, CAST(round(close_price * 100) AS HUGEINT) - CAST(round(prev * 100) AS HUGEINT) AS ch,
         CAST(round(prev * 100) AS HUGEINT) AS pc
  FROM p
)
SELECT sector_code, trade_date, open_price, high_price, low_price, close_price, volume,
       CASE WHEN pc <> 0 {extra_change} THEN CAST(sign(ch) * sign(pc) * ((2 * abs(ch) * 10000 + abs(pc)) // (2 * abs(pc))) AS DOUBLE) / 100 END AS change_pct,
       amount, trades
FROM c
"""

DAILY_SECTOR_BARS_SQL = _SECTOR_BARS_SQL.format(
    extra_industry="", extra_bar="", extra_change="AND prev_date = trade_date - INTERVAL 1 DAY"
)

REBUILD_SECTOR_HISTORY_SQL = _SECTOR_BARS_SQL.format(
    extra_industry="AND s.industry <> '存託憑證'", extra_bar="AND b.close > 0", extra_change=""
)

SECTOR_DAILY_SQL = f"""
SELECT b.sector_code, c.name AS sector_name, b.trade_date, b.open_price, b.high_price, b.low_price, b.close_price,
       b.volume, b.amount, b.change_pct
FROM ({REBUILD_SECTOR_HISTORY_SQL}) b LEFT JOIN sector_codes c ON c.code = b.sector_code
"""

SECTOR_RELATIVE_STRENGTH_SQL = f"""
SELECT d.stock_code, d.trade_date, c.code AS sector_code, d.change_percent AS stock_change_pct,
       b.change_pct AS sector_change_pct, round(d.change_percent - b.change_pct, 2) AS relative_pct
FROM ({DAILY_CHANGE_SQL}) d JOIN listed_stocks s USING (stock_code) JOIN sector_codes c ON s.industry = c.name
JOIN ({REBUILD_SECTOR_HISTORY_SQL}) b ON b.sector_code = c.code AND b.trade_date = d.trade_date
WHERE s.industry <> ''
"""

SECTOR_MOMENTUM_RANK_SQL = f"""
WITH b AS (
  SELECT sector_code, trade_date, CAST(round(close_price * 100) AS HUGEINT) AS now,
         lag(CAST(round(close_price * 100) AS HUGEINT), 20) OVER (PARTITION BY sector_code ORDER BY trade_date) AS past
  FROM ({REBUILD_SECTOR_HISTORY_SQL})
), m AS (
  SELECT *, CAST(sign(now - past) * ((2 * abs(now - past) * 10000 + past) // (2 * past)) AS DOUBLE) / 100 AS momentum_pct
  FROM b WHERE past <> 0
)
SELECT trade_date, sector_code, c.name AS sector_name, momentum_pct,
       row_number() OVER (PARTITION BY trade_date ORDER BY momentum_pct DESC, sector_code) AS rank
FROM m LEFT JOIN sector_codes c ON c.code = sector_code
"""

SECTOR_RETURN_CORRELATION_SQL = """
WITH m AS (
  SELECT s.stock_code, c.code AS sector_code FROM listed_stocks s JOIN sector_codes c ON s.industry = c.name
  WHERE s.industry IS NOT NULL AND s.industry <> '' AND s.industry <> '存託憑證'
), a AS (
  SELECT m.sector_code, b.trade_date, sum(coalesce(b.close * b.volume, 0)) AS n, sum(b.volume) AS volume
  FROM price_bars b JOIN m USING (stock_code) WHERE b.volume > 0 AND b.close > 0 GROUP BY ALL
), r AS (
  SELECT sector_code, trade_date,
    sign(n) * ((2 * abs(CAST(n * 100 AS HUGEINT)) + volume) // (2 * volume)) AS close_c FROM a
), c AS (
  SELECT sector_code, trade_date, close_c - lag(close_c) OVER w AS ch, lag(close_c) OVER w AS pc
  FROM r WINDOW w AS (PARTITION BY sector_code ORDER BY trade_date)
), x AS (
  SELECT sector_code, trade_date,
         CAST(sign(ch) * sign(pc) * ((2 * abs(ch) * 10000 + abs(pc)) // (2 * abs(pc))) AS DOUBLE) / 100 AS x
  FROM c WHERE pc IS NOT NULL AND pc <> 0
)
SELECT a.sector_code AS sector_a, b.sector_code AS sector_b, count(*) AS n_days,
       CASE WHEN stddev_pop(a.x) > 0 AND stddev_pop(b.x) > 0 THEN corr(a.x, b.x) END AS corr
FROM x a JOIN x b ON a.trade_date = b.trade_date AND a.sector_code < b.sector_code
GROUP BY ALL HAVING count(*) >= 3
"""

SECTOR_VWAP_PREVIEW_SQL = """
WITH a AS (
  SELECT s.industry, sum(coalesce(b.close * b.volume, 0)) AS n, sum(b.volume) AS volume,
         count(DISTINCT b.stock_code) AS stocks
  FROM price_bars b JOIN listed_stocks s USING (stock_code)
  WHERE b.trade_date = DATE '2026-03-31' AND b.volume > 0 AND s.industry IS NOT NULL
  GROUP BY s.industry
)
SELECT a.industry,
       CAST(sign(n) * ((2 * abs(CAST(n * 100 AS HUGEINT)) * 100 + volume) // (2 * volume)) AS DOUBLE) / 10000 AS vwap,
       volume, CAST(stocks AS BIGINT) AS stocks, coalesce(c.code, '???') AS sector_code
FROM a LEFT JOIN sector_codes c ON a.industry = c.name
ORDER BY volume DESC, industry
"""
