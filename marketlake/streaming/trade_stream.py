"""Streaming jobs over executed trades: one-minute bars, activity sessions and price alerts.

All read the trade files with a file ``readStream``; no watermark is set,
because no trade may be dropped for arriving late.  For sessions and alerts, each micro-batch

1. appends the trades not seen before to a store, by month (a repeated delivery is an
   identical row, so only the batch's months are searched for it);
2. sums its own new trades up into partial sessions or alerts and appends those.

A batch that runs again after a failure finds its trades stored, adds those that are missing, and
appends equal partial rows, which count once.  Minute bars are nearly as many as the trades, so their
trades are not stored beside them: each partial bar carries the ids of its trades, and a batch that runs again
appends bars of those trades only that no stored bar holds.

Partial results combine in any order, so the current bars, sessions or alerts are one
aggregate over them; no batch rewrites what others have made.  Progress is in the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.cells import clean_cell
from marketlake.operators import alerts, trades as trade_ops
from marketlake.plans.store import new_run_dir
from marketlake.tables import read_table, schema_of, stream_path

MINUTE_BAR_COLUMNS = ["symbol", "minute_start", "open", "high", "low", "close", "volume", "trades"]
SESSION_COLUMNS = ["symbol", "session_start", "session_end", "trades", "volume"]

STORE_SCHEMA = (
    "trade_id bigint, symbol string, traded_at timestamp_ntz, price decimal(10,2), quantity int, batch_id bigint, trade_month date"
)
PARTIAL_BARS_SCHEMA = (
    "symbol string, minute_start timestamp_ntz, first_key decimal(38,0), last_key decimal(38,0), "
    "open decimal(10,2), high decimal(10,2), low decimal(10,2), close decimal(10,2), volume bigint, trades bigint, "
    "trade_ids array<bigint>, trade_month date"
)
SESSIONS_SCHEMA = (
    "symbol string, session_start timestamp_ntz, session_end timestamp_ntz, trades bigint, volume bigint, batch_id bigint"
)
ALERTS_SCHEMA = (
    "symbol string, trade_date date, direction string, order_key decimal(38,0), alerted_at timestamp_ntz, "
    "price decimal(10,2), prev_close decimal(10,2), change_pct decimal(20,2), batch_id bigint"
)


def _appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def store_new_trades(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append the trades of a micro-batch that no earlier delivery brought; returns all that this batch has stored."""
    months = [r[0] for r in batch.select(F.trunc("traded_at", "month")).distinct().collect()]
    rows = batch.distinct().withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "trade_month": F.trunc("traded_at", "month")})
    seen = _appended(spark, path, STORE_SCHEMA).where(F.col("trade_month").isin(months)).select("trade_id")
    rows.join(seen, "trade_id", "left_anti").write.mode("append").partitionBy("trade_month", "batch_id").parquet(path)
    return _appended(spark, path, STORE_SCHEMA).where((F.col("batch_id") == batch_id) & F.col("trade_month").isin(months))


def append_new_bars(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Append partial bars of those trades of a micro-batch that no stored bar holds."""
    month = F.trunc("traded_at", "month")
    months = [r[0] for r in batch.select(month).distinct().collect()]
    rows = batch.where(F.col("traded_at").isNotNull() & F.col("quantity").isNotNull())
    stored = _appended(spark, path, PARTIAL_BARS_SCHEMA).where(F.col("trade_month").isin(months))
    if not stored.isEmpty():
        rows = rows.join(stored.select(F.explode("trade_ids").alias("trade_id")), "trade_id", "left_anti")
    # Copies of a trade are in the same minute, so one exchange serves both to drop them and to build the bars.
    rows = rows.withColumn("minute_start", trade_ops.minute_start()).repartition("symbol", "minute_start").distinct()
    bars = trade_ops.partial_minute_bars(rows, F.collect_list("trade_id").alias("trade_ids"))
    bars = bars.withColumn("trade_month", F.trunc("minute_start", "month"))
    bars.write.mode("append").partitionBy("trade_month").option("compression", "zstd").parquet(path)


def _run_trades(spark: SparkSession, source: str, checkpoint: str, sink: Callable[[DataFrame, int], None],
                max_files_per_trigger: int | None) -> None:
    """Give the new trades of ``source``, one file or a folder of them, to ``sink`` batch by batch."""
    reader = spark.readStream.schema(schema_of("stock_trades"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trades = reader.parquet(source).select("trade_id", clean_cell(F.col("symbol")).alias("symbol"), "traded_at", "price", "quantity")
    trades.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_trade_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame],
                     schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the trades of ``source`` and return the partial rows of all batches."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        partial = summarise(store_new_trades(spark, f"{out_dir}/trades", batch, batch_id))
        partial.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out_dir}/partial")

    _run_trades(spark, source, checkpoint, sink, max_files_per_trigger)
    return _appended(spark, f"{out_dir}/partial", schema).distinct().drop("batch_id")


def run_minute_bars(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    path = f"{out_dir}/partial"
    _run_trades(spark, source, checkpoint, lambda batch, _: append_new_bars(spark, path, batch), max_files_per_trigger)
    # Only bars of different batches combine, so summing up before the exchange would widen the rows and save none.
    partial = _appended(spark, path, PARTIAL_BARS_SCHEMA).drop("trade_ids", "trade_month").repartition("symbol", "minute_start")
    return trade_ops.combine_minute_bars(partial).select(*MINUTE_BAR_COLUMNS)


def intraday_minute_bars_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the trades under ``root`` into one-minute bars and return the final bars."""
    run = out or new_run_dir(spark, "intraday_minute_bars_stream")
    return run_minute_bars(spark, stream_path(root, "stock_trades"), f"{run}/minute_bars", f"{run}/checkpoint")


def run_sessions(spark: SparkSession, source: str, out_dir: str, checkpoint: str, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    partial = run_trade_stream(
        spark, source, out_dir, checkpoint, lambda new: trade_ops.activity_sessions(new).select(*SESSION_COLUMNS),
        SESSIONS_SCHEMA, max_files_per_trigger,
    )
    return trade_ops.combine_sessions(partial).select(*SESSION_COLUMNS)


def trade_activity_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the trades under ``root`` into activity sessions and return the final sessions."""
    run = out or new_run_dir(spark, "trade_activity_sessions")
    return run_sessions(spark, stream_path(root, "stock_trades"), f"{run}/sessions", f"{run}/checkpoint")


def run_alerts(spark: SparkSession, source: str, bars: DataFrame, out_dir: str, checkpoint: str, threshold: float = 5, *,
               max_files_per_trigger: int | None = None) -> DataFrame:
    partial = run_trade_stream(
        spark, source, out_dir, checkpoint, lambda new: alerts.first_moves(new, bars, threshold), ALERTS_SCHEMA, max_files_per_trigger
    )
    return alerts.earliest_alerts(partial).select(*alerts.ALERT_COLUMNS)


def price_move_alerts(spark: SparkSession, root: str, threshold: float = 5, out: str | None = None) -> DataFrame:
    """Stream the trades under ``root`` and return one alert per stock, day and direction of a large move."""
    run = out or new_run_dir(spark, "price_move_alerts")
    bars = read_table(spark, root, "price_bars")
    return run_alerts(spark, stream_path(root, "stock_trades"), bars, f"{run}/alerts", f"{run}/checkpoint", threshold)
