"""Incremental daily-bar load from landed quote payloads (Structured Streaming).

Payload files are read with a file ``readStream`` as they land; each
micro-batch is parsed with the same rules as the batch load and merged into
the kept bars table.  Late days are never discarded (there is no watermark): a
payload for an old day merges like any other.

Every stored bar remembers the landed row that set it, and only a row that landed
later replaces it.  The final table therefore equals the batch load over all payloads,
whatever the batch boundaries, and a batch that runs again after a failure changes
nothing that it has already written.  Progress is in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.kept import KeptTable
from marketlake.plans.loads import BAR_COLUMNS, DEFAULT_LOAD_TIME, merge_kept_quotes, with_arrival
from marketlake.plans.store import new_run_dir
from marketlake.sources import quotes
from marketlake.tables import read_table, schema_of, stream_path


def run_quote_stream(
    spark: SparkSession,
    source: str,
    base_bars: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    load_time=DEFAULT_LOAD_TIME,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every payload file of ``source``, one file or a folder of them, and stop; returns the bars table.

    Each micro-batch reads only the months that its payloads touch and appends only the bars that it changes.
    """
    table = KeptTable(spark, table_path, "daily_kline")
    table.start(with_arrival(base_bars))
    reader = spark.readStream.schema(schema_of("daily_payloads"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).where(F.col("feed").isin(*quotes.QUOTE_FEEDS))

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged = f"{new_run_dir(spark, 'quote_stream')}/batch"
        merge_kept_quotes(table, quotes.valid_quotes(batch), batch_id + 1, load_time, staged)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current().select(*BAR_COLUMNS)


def incremental_quote_stream(spark: SparkSession, root: str, load_time=DEFAULT_LOAD_TIME, out: str | None = None) -> DataFrame:
    """Stream the landed quote payloads under ``root`` into the stored bars, then return the bars."""
    run = out or new_run_dir(spark, "incremental_quote_stream")
    return run_quote_stream(
        spark, stream_path(root, "daily_payloads"), read_table(spark, root, "price_bars"), f"{run}/daily_kline",
        f"{run}/checkpoint", load_time=load_time,
    )
