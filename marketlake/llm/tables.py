"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.plans.store import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame into the session's shared folder and read it back.

    Later steps then read files instead of recomputing, so a lost executor
    costs its own tasks only, and every reader sees the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
