"""Where jobs write, and how they write.

Jobs write Parquet tables under a warehouse root taken from the session:
``spark.marketlake.warehouse`` when set, else a folder under the session's
checkpoint directory (the cluster's shared folder), else under Spark's SQL
warehouse directory.  Each job run writes into a fresh run folder, so a run
never deletes anything it did not create, and a re-run after a lost executor
simply writes its own new folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.marketlake.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if checkpoint:
        return checkpoint.rstrip("/") + "/marketlake"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketlake"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (remote clients) expose only the setting.
        return spark.conf.get("spark.checkpoint.dir", None)


def new_run_dir(spark: SparkSession, job: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def spread_for_write(df: DataFrame, column: str, values: int | None = None) -> DataFrame:
    """Hash-distribute rows on a partition column over the session's shuffle width.

    With an explicit count the writers stay parallel; left to adaptive
    coalescing, a small table with many partition folders would be written by
    a single task, one folder after another.  ``values`` says how many values
    the column has; where they are fewer than the writers, the rows of each
    value are dealt over several, so that no task writes a whole month alone.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if values and values < width:
        return df.repartition(width, F.col(column), F.pmod(F.xxhash64(*df.columns), F.lit(-(-width // values))))
    return df.repartition(width, column)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    return write_table(df, path, partition_by, mode="append")


def read_written(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
