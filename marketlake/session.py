"""Session settings the jobs are designed for.

Adaptive query execution re-plans joins and coalesces shuffle partitions from
runtime sizes, and its skew-join handling splits oversized join partitions;
broadcast joins happen only below the size threshold that Spark measures.
Settings already present in the session (cluster defaults) win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the defaults for every setting the session does not already carry."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def session(app_name: str = "marketlake") -> SparkSession:
    """The active session (or a new one on the cluster's master), configured."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())
