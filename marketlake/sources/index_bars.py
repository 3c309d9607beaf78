"""Downloaded index history -> stored index bars with watermark-based appends.

Four tickers are loaded; others are dropped.  Prices are rounded to 2 places
half away from zero, volume is truncated to an integer (NULL -> 0).  Arrival
order is the row position in the landed history (file name, row index), read
from Parquet's hidden ``_metadata`` column, so "first copy wins" is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import pct_change, round_half_away
from marketlake.operators.prices import _date

# Downloaded ticker -> stored symbol.
INDEX_SYMBOLS = {"^TWII": "TWII", "^DJI": "DJI", "^IXIC": "IXIC", "^SOX": "SOX"}
LOCAL_INDEX = "TWII"
INDEX_BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]


def with_row_position(history: DataFrame) -> DataFrame:
    """Add ``pos`` = (file name, row index) from the Parquet scan's metadata."""
    return history.select(
        "*", F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias("pos")
    )


def clean_index_history(history: DataFrame) -> DataFrame:
    """Map tickers to symbols and type the bar columns; keeps ``pos`` when present."""
    mapping = F.create_map(*[x for k, v in INDEX_SYMBOLS.items() for x in (F.lit(k), F.lit(v))])
    symbol = mapping[F.col("ticker")]
    out = history.where(F.col("ticker").isin(*INDEX_SYMBOLS)).select(
        symbol.alias("symbol"),
        F.to_date("ts").alias("trade_date"),
        round_half_away(F.col("Open"), 2).alias("open"),
        round_half_away(F.col("High"), 2).alias("high"),
        round_half_away(F.col("Low"), 2).alias("low"),
        round_half_away(F.col("Close"), 2).alias("close"),
        F.coalesce(F.col("Volume").cast("bigint"), F.lit(0).cast("bigint")).alias("volume"),
        *(["pos"] if "pos" in history.columns else []),
    )
    return out


def first_per_key(rows: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date): the earliest position wins."""
    vals = F.struct(*[F.col(c) for c in INDEX_BAR_COLUMNS[2:]])
    return rows.groupBy("symbol", "trade_date").agg(F.min_by(vals, "pos").alias("v")).select(
        "symbol", "trade_date", "v.*"
    )


def index_watermarks(stored: DataFrame) -> DataFrame:
    """Latest stored date per symbol."""
    return stored.groupBy("symbol").agg(F.max("trade_date").alias("latest_date"))


def index_increment(cleaned: DataFrame, stored: DataFrame, end_date) -> DataFrame:
    """Candidate bars newer than each symbol's watermark and on or before ``end_date``.

    Symbols without stored rows are skipped.  The watermark table has one row
    per symbol, so joining it is a small equi-join with a range residual.
    """
    wm = index_watermarks(stored)
    cand = cleaned.join(wm, "symbol").where(
        (F.col("trade_date") > F.col("latest_date")) & (F.col("trade_date") <= _date(end_date))
    ).drop("latest_date")
    fresh = first_per_key(cand)
    # Insert only keys that are absent (existing rows never change).
    return fresh.join(stored.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti")


def load_index_bars(history: DataFrame, cutoff="2025-12-31", end_date="2026-05-15"):
    """Build the stored table up to ``cutoff`` then append newer bars per symbol.

    Returns ``(final_table, inserted_per_symbol)``.
    """
    cleaned = clean_index_history(with_row_position(history) if "pos" not in history.columns else history)
    stored = first_per_key(cleaned.where(F.col("trade_date") <= _date(cutoff)))
    inserted = index_increment(cleaned, stored, end_date)
    final = stored.unionByName(inserted)
    report = inserted.groupBy("symbol").agg(F.count(F.lit(1)).alias("inserted"))
    return final, report


def index_daily_change(index_bars: DataFrame) -> DataFrame:
    """Daily percent change per index against its latest earlier bar."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        index_bars.select("symbol", "trade_date", "close", F.lag("close").over(w).alias("prev_close"))
        .where(F.col("prev_close").isNotNull())
        .withColumn("change_pct", F.when(F.col("prev_close") != 0, pct_change("close", "prev_close")))
    )


def stock_market_beta(paired: DataFrame) -> DataFrame:
    """Slope and correlation of each stock's daily changes against the index's, from at least two common days.

    Takes the rows of :func:`stock_vs_index_change`.  The slope is NULL when the
    index never moved differently, the correlation also when the stock did not.
    """
    x, y = F.col("index_change_pct").cast("double"), F.col("change_percent").cast("double")
    together, spread_x, spread_y = F.covar_pop(x, y), F.stddev_pop(x), F.stddev_pop(y)
    sums = paired.where(x.isNotNull() & y.isNotNull()).groupBy("stock_code").agg(
        F.count("*").alias("days"), together.alias("together"), spread_x.alias("x"), spread_y.alias("y")
    )
    correlation = F.try_divide("together", F.col("x") * F.col("y"))
    return sums.where("days >= 2").select(
        "stock_code", "days", F.try_divide("together", F.col("x") * F.col("x")).alias("beta"),
        F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )


def stock_vs_index_change(changes: DataFrame, index_bars: DataFrame, symbol: str = LOCAL_INDEX) -> DataFrame:
    """Each stock's daily change beside the local index's change on the same day."""
    idx = index_daily_change(index_bars.where(F.col("symbol") == symbol)).select(
        "trade_date", F.col("change_pct").alias("index_change_pct")
    )
    # One row per trading day, whatever the number of stocks.
    return changes.join(F.broadcast(idx), "trade_date").select(
        "stock_code", "trade_date", "change_percent", "index_change_pct",
        (F.col("change_percent") - F.col("index_change_pct")).cast("decimal(10,2)").alias("excess_pct"),
    )
