"""Loads into tables kept from run to run, and writes that share a partition among tasks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import loads
from marketlake.plans.store import spread_for_write, write_table
from marketlake.tables import read_table
from tests.conftest import assert_same


@pytest.mark.parametrize("job, feed", [
    (loads.load_institutional_flows, "daily_payloads"),
    (loads.load_monthly_revenue, "revenue_files"),
    (loads.load_quarterly_filings, "quarterly_files"),
    (loads.backfill_quarterly_statements, "statement_payloads"),
])
def test_later_loads_add_to_the_stored_table(spark, sf001, tmp_path, job, feed):
    rows = read_table(spark, sf001, feed)
    key = rows.columns[0]
    middle = rows.agg(F.expr(f"percentile_disc(0.5) within group (order by {key})")).first()[0]
    for name, part in {"early": rows.where(F.col(key) <= middle), "late": rows, "none": rows.where("false")}.items():
        part.write.parquet(os.path.join(tmp_path, name, f"{feed}.parquet"))
        read_table(spark, sf001, "listed_stocks").write.parquet(os.path.join(tmp_path, name, "listed_stocks.parquet"))
    kept = os.path.join(tmp_path, "kept")
    early, late, after = (job(spark, os.path.join(tmp_path, name), table_path=kept).collect() for name in ("early", "late", "none"))
    assert 0 < len(early) < len(late)
    assert_same(late, job(spark, sf001).collect())
    assert_same(after, late)


def test_one_month_is_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(1000).withColumn("month", F.lit("2024-01"))
    write_table(spread_for_write(rows, "month", 1), f"{tmp_path}/table", ["month"])
    files = [f for f in os.listdir(f"{tmp_path}/table/month=2024-01") if f.endswith(".parquet")]
    assert len(files) >= 4
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1000
