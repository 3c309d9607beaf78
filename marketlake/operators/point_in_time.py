"""What was known when: versions of daily bars, and the fundamentals that had landed by each day.

Feeds correct themselves, so the stored tables hold figures that nobody had at
the time.  Back-tests need the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["open", "high", "low", "close", "volume"]


def price_bar_versions(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every version of each bar with the time from which, and until which, it was the latest.

    ``bars`` are the stored bars, older than any feed; ``quotes`` are valid landed rows.  A landing that
    repeats the state before it is no version.  Copies of a stored bar count once.
    """
    key = ["stock_code", "trade_date"]
    state = F.struct(*MEASURES)
    landed = quotes.groupBy(*key, F.col("landed_at").alias("valid_from")).agg(F.max_by(state, F.struct("payload_id", "position")).alias("state"))
    stored = bars.dropDuplicates(key).select(*key, F.lit(None).cast("timestamp_ntz").alias("valid_from"), state.alias("state"))
    # As many rows as a bar was landed.
    line = Window.partitionBy(*key).orderBy(F.col("valid_from").asc_nulls_first())
    seen = stored.unionByName(landed).select("*", F.lag("state").over(line).alias("before"), F.row_number().over(line).alias("place"))
    new = seen.where((F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    until = F.lead("valid_from").over(line)
    return new.select(
        *key, F.row_number().over(line).alias("version"), "state.*", "valid_from", until.alias("valid_to"), until.isNull().alias("is_current")
    )


def _known_from() -> Column:
    """The first day on which a landed file counts: the one after it landed."""
    return F.date_add(F.to_date("landed_at"), 1).alias("day")


def _latest_known(bars: DataFrame, news: DataFrame, name: str) -> DataFrame:
    """Add to each bar the greatest ``news(stock_code, day, known)`` of its stock so far, as the column ``name``.

    Bars and news are put in one line per stock, in which a running maximum
    carries what is known from day to day.
    """
    line = Window.partitionBy("stock_code").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = bars.select("stock_code", F.col("trade_date").alias("day"), F.struct(*bars.columns).alias("bar"))
    both = rows.unionByName(news.select("stock_code", "day", "known"), allowMissingColumns=True)
    return both.withColumn(name, F.max("known").over(line)).where("bar is not null").select("bar.*", name)


def point_in_time_fundamentals(bars: DataFrame, revenue_rows: DataFrame, quarterly_rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Each bar with the newest revenue month and quarter that files landed before its day gave.

    ``revenue_rows`` and ``quarterly_rows`` are valid file lines, which ``order`` puts in order of arrival.  A correction shows
    from the day after it landed, and so does the EPS of a quarter whose margins were known before.
    """
    arrival = F.struct(*order)
    revenue = revenue_rows.select("stock_code", _known_from(), F.struct("year_month", arrival.alias("order"), "revenue", "revenue_yoy").alias("known"))
    # The state of a quarter after each of its lines: the last margins so far with the last EPS so far.
    so_far = Window.partitionBy("stock_code", "year", "quarter").orderBy(*order)
    last = lambda kind, *columns: F.last(F.when(F.col("kind") == kind, F.struct(*columns)), ignorenulls=True).over(so_far)
    states = quarterly_rows.select(
        "stock_code", "year", "quarter", _known_from(), arrival.alias("order"),
        last("margins", "gross_margin", "aftertax_margin").alias("margins"), last("eps", "eps").alias("eps"),
    ).where("margins is not null")
    quarters = states.select("stock_code", "day", F.struct("year", "quarter", "order", "margins", "eps").alias("known"))
    known = _latest_known(_latest_known(bars.select("stock_code", "trade_date", "close"), revenue, "month"), quarters, "profit")
    return known.select(
        "stock_code", "trade_date", "close", F.col("month.year_month").alias("revenue_month"), "month.revenue", "month.revenue_yoy",
        F.col("profit.year").alias("profit_year"), F.col("profit.quarter").alias("profit_quarter"),
        "profit.margins.gross_margin", "profit.margins.aftertax_margin", "profit.eps.eps",
    )
