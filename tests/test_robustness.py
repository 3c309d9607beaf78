"""Rare but well-formed input: tables in part files, tied trades, odd CSV cells, zero prices."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.functions.csvtext import split_cells
from marketlake.operators import trades
from marketlake.streaming import quote_stream, trade_stream
from marketlake.tables import read_table
from tests.conftest import assert_same


@pytest.mark.parametrize("job", [trade_stream.intraday_minute_bars_stream, trade_stream.trade_activity_sessions, quote_stream.incremental_quote_stream])
def test_streams_read_folders_of_part_files(spark, sf001, tmp_path, job):
    for name in ("stock_trades", "daily_payloads", "price_bars"):
        read_table(spark, sf001, name).repartition(3).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    whole, parts = (job(spark, root).drop("created_at").collect() for root in (sf001, str(tmp_path)))
    assert len(whole) > 0
    assert_same(parts, whole)


def test_trades_at_one_instant_share_a_session(spark):
    start = dt.datetime(2024, 1, 2, 9, 0)
    times = [start + dt.timedelta(minutes=10 * group) for group in range(10) for _ in range(8)]
    rows = spark.createDataFrame([(i, "1101", t, 100) for i, t in enumerate(times)], "trade_id bigint, symbol string, traded_at timestamp_ntz, quantity int")
    found = trades.activity_sessions(rows.repartition(5)).select("session_start", "session_end", "trades").collect()
    assert sorted(map(tuple, found)) == [(t, t, 8) for t in times[::8]]


@pytest.mark.parametrize("line, cells", [
    (",a,b", ["", "a", "b"]),
    ('"1,234",,"x ""y"" z",', ['"1,234"', "", '"x ""y"" z"', ""]),
    ('a,"' + "n" * 100_000 + '",b', ["a", '"' + "n" * 100_000 + '"', "b"]),
    ('"' + '""' * 20_000 + '",b', ['"' + '""' * 20_000 + '"', "b"]),
])
def test_csv_cells(spark, line, cells):
    assert spark.createDataFrame([(line,)], "line string").select(split_cells(F.col("line"))).first()[0] == cells


def test_zero_high_has_no_excess(spark):
    day = dt.datetime(2024, 1, 2, 9, 0)
    sold = spark.createDataFrame([(1, "1101", day, Decimal("5.00"), 100, "buy")], "trade_id bigint, symbol string, traded_at timestamp_ntz, price decimal(10,2), quantity int, side string")
    bars = spark.createDataFrame([("1101", day.date(), Decimal("0.00"), Decimal("0.00"))], "stock_code string, trade_date date, low decimal(10,2), high decimal(10,2)")
    row = trades.trade_bar_reconciliation(sold, bars).first()
    assert (row.outside, row.max_excess_pct) == (1, None)
