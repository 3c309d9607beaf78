"""Trading-calendar questions: gaps, previous trading days, expected periods.

A calendar spine is generated with ``sequence`` over a requested span (its
size is the span in days, independent of the data) and compared with the
distinct bar dates, which are themselves bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.prices import _date


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def day_spine(spark: SparkSession, start, end, column: str = "day") -> DataFrame:
    """One row per calendar day in ``[start, end]``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(_as_date(start)), F.lit(_as_date(end)))).alias(column)
    )


def is_weekday(d: Column) -> Column:
    # weekday(): Monday = 0 ... Sunday = 6
    return F.weekday(d) < 5


def bar_dates(bars: DataFrame) -> DataFrame:
    return bars.select("trade_date").distinct()


def gap_dates(spark: SparkSession, bars: DataFrame, start="2023-01-02", end="2026-03-31") -> DataFrame:
    """Weekdays in ``[start, end]`` on which no stock has a bar (holidays included)."""
    spine = day_spine(spark, start, end, "gap_date").where(is_weekday(F.col("gap_date")))
    days = bar_dates(bars).withColumnRenamed("trade_date", "gap_date")
    return spine.join(days, "gap_date", "left_anti").orderBy("gap_date")


def _probe_frame(spark: SparkSession, probes: Iterable | None, default_start, default_end) -> DataFrame:
    if probes is None:
        return day_spine(spark, default_start, default_end, "probe")
    rows = sorted({_as_date(p) for p in probes})
    return spark.createDataFrame([(d,) for d in rows], "probe date")


def _previous_market_date(probes: DataFrame, bars: DataFrame, inclusive: bool) -> DataFrame:
    """For each probe, the greatest bar date before it (or on it when ``inclusive``).

    Probes and bar dates are unioned and ordered once; the previous market date
    is a running ``max`` of bar dates, which avoids a theta join between the
    two sets.
    """
    from pyspark.sql import Window

    days = bar_dates(bars).select(F.col("trade_date").alias("d"), F.lit(0).alias("is_probe"))
    p = probes.select(F.col("probe").alias("d"), F.lit(1).alias("is_probe"))
    # Bar dates sort before probes on the same day when the probe may resolve to itself.
    tie = F.col("is_probe") if inclusive else -F.col("is_probe")
    w = Window.orderBy("d", tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = days.unionByName(p).select(
        "d", "is_probe", F.max(F.when(F.col("is_probe") == 0, F.col("d"))).over(w).alias("prev_market")
    )
    out = marked.where(F.col("is_probe") == 1)
    if not inclusive:
        out = out.withColumn("prev_market", F.when(F.col("prev_market") < F.col("d"), F.col("prev_market")))
    return out.select(F.col("d").alias("probe"), "prev_market")


def prev_trading_day(spark: SparkSession, bars: DataFrame, probes: Iterable | None = None) -> DataFrame:
    """Latest market date strictly before each probe, else the probe minus one day."""
    probe_df = _probe_frame(spark, probes, "2026-01-01", "2026-04-05")
    prev = _previous_market_date(probe_df, bars, inclusive=False)
    return prev.select("probe", F.coalesce("prev_market", F.date_sub("probe", 1)).alias("prev_date"))


def resolve_trade_date(spark: SparkSession, bars: DataFrame, probes: Iterable | None = None) -> DataFrame:
    """The probe itself when it has bars, else the previous market date, else the day before."""
    probe_df = _probe_frame(spark, probes, "2026-01-01", "2026-04-05")
    prev = _previous_market_date(probe_df, bars, inclusive=True)
    resolved = F.coalesce("prev_market", F.date_sub("probe", 1))
    return prev.select("probe", resolved.alias("resolved"), (resolved != F.col("probe")).alias("used_fallback"))


def pending_load_dates(
    spark: SparkSession,
    bars: DataFrame,
    as_of="2026-03-31",
    lookback: int = 5,
    include_as_of: bool = False,
    range_start="2026-04-01",
    range_end="2026-04-30",
) -> DataFrame:
    """Weekdays a daily load must fetch: recent gap days, then the requested range.

    Gap candidates are the ``lookback`` weekdays ending the day before
    ``as_of`` (or on ``as_of`` with ``include_as_of``); a candidate with no bar
    of any stock is a gap.  The range contributes its other weekdays.
    """
    as_of_d = _as_date(as_of)
    last = as_of_d if include_as_of else as_of_d - dt.timedelta(days=1)
    candidates, d = [], last
    while len(candidates) < lookback:
        if d.weekday() < 5:
            candidates.append(d)
        d -= dt.timedelta(days=1)
    cand = spark.createDataFrame([(c,) for c in candidates], "load_date date")
    gaps = cand.join(
        bar_dates(bars).withColumnRenamed("trade_date", "load_date"), "load_date", "left_anti"
    ).withColumn("reason", F.lit("gap"))
    rng = day_spine(spark, range_start, range_end, "load_date").where(is_weekday(F.col("load_date")))
    rest = rng.join(gaps.select("load_date"), "load_date", "left_anti").withColumn("reason", F.lit("range"))
    return gaps.unionByName(rest).orderBy("load_date")


def period_coverage(
    spark: SparkSession,
    bars: DataFrame,
    revenue_rows: DataFrame,
    margin_rows: DataFrame,
    start="2023-01-02",
    end="2026-03-31",
) -> DataFrame:
    """Stocks loaded per expected weekday, month and quarter; missing periods show 0.

    ``revenue_rows`` carries ``stock_code`` and ``year_month`` (ROC text);
    ``margin_rows`` carries ``stock_code``, ``year`` and ``quarter`` ('Q1'..'Q4').
    """
    from marketlake.functions.roc import roc_month_to_date

    spine = day_spine(spark, start, end, "d")
    days = spine.where(is_weekday(F.col("d"))).select(F.lit("day").alias("period_type"), F.col("d").alias("period_start"))
    months = spine.select(F.lit("month").alias("period_type"), F.trunc("d", "month").alias("period_start")).distinct()
    quarters = spine.select(F.lit("quarter").alias("period_type"), F.trunc("d", "quarter").alias("period_start")).distinct()
    expected = days.unionByName(months).unionByName(quarters)

    day_counts = bars.groupBy(F.col("trade_date").alias("period_start")).agg(
        F.countDistinct("stock_code").alias("stocks")
    ).withColumn("period_type", F.lit("day"))
    month_counts = revenue_rows.groupBy(roc_month_to_date(F.col("year_month")).alias("period_start")).agg(
        F.countDistinct("stock_code").alias("stocks")
    ).withColumn("period_type", F.lit("month"))
    q_month = (F.substring(F.col("quarter"), 2, 1).try_cast("int") - 1) * 3 + 1
    quarter_counts = margin_rows.where(F.col("quarter").rlike("^Q[1-4]$")).groupBy(
        F.make_date(F.col("year"), q_month, F.lit(1)).alias("period_start")
    ).agg(F.countDistinct("stock_code").alias("stocks")).withColumn("period_type", F.lit("quarter"))
    counts = day_counts.unionByName(month_counts).unionByName(quarter_counts)
    return expected.join(counts, ["period_type", "period_start"], "left").select(
        "period_type", "period_start", F.coalesce("stocks", F.lit(0)).cast("bigint").alias("stocks")
    )


GAP_DATES_SQL = """
SELECT CAST(d AS DATE) AS gap_date
FROM range(DATE '2023-01-02', DATE '2026-03-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT trade_date FROM price_bars)
ORDER BY gap_date
"""

PREV_TRADING_DAY_SQL = """
SELECT CAST(d AS DATE) AS probe,
       coalesce((SELECT max(trade_date) FROM price_bars WHERE trade_date < CAST(d AS DATE)),
                CAST(d AS DATE) - INTERVAL 1 DAY)::DATE AS prev_date
FROM range(DATE '2026-01-01', DATE '2026-04-05' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
"""

RESOLVE_TRADE_DATE_SQL = """
WITH r AS (
  SELECT CAST(d AS DATE) AS probe,
         coalesce((SELECT max(trade_date) FROM price_bars WHERE trade_date <= CAST(d AS DATE)),
                  CAST(d AS DATE) - INTERVAL 1 DAY)::DATE AS resolved
  FROM range(DATE '2026-01-01', DATE '2026-04-05' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT probe, resolved, resolved <> probe AS used_fallback FROM r
"""

PENDING_LOAD_DATES_SQL = """
WITH cand AS (
  SELECT CAST(d AS DATE) AS load_date FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5 ORDER BY d DESC LIMIT 5
), gaps AS (
  SELECT load_date, 'gap' AS reason FROM cand WHERE load_date NOT IN (SELECT trade_date FROM price_bars)
), rng AS (
  SELECT CAST(d AS DATE) AS load_date, 'range' AS reason
  FROM range(DATE '2026-04-01', DATE '2026-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT load_date FROM gaps)
)
SELECT * FROM gaps UNION ALL SELECT * FROM rng ORDER BY load_date
"""
