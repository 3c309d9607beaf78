"""Streaming jobs equal their batch form whatever the batch boundaries, across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.operators import trades as trade_ops
from marketlake.plans import loads
from marketlake.plans.kept import KeptTable
from marketlake.plans.loads import BAR_COLUMNS, merge_quotes
from marketlake.streaming import quote_stream, trade_stream
from marketlake.tables import read_table


def land_in_parts(df, order_col: str, parts: int, base: str) -> list[str]:
    """Write ``df`` as ``parts`` files, interleaved so late rows can land in early files."""
    folders = []
    for i in range(parts):
        path = f"{base}/part{i}"
        df.where(F.pmod(F.col(order_col), F.lit(parts)) == (parts - 1 - i)).coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def copy_files(spark, folders: list[str], landing: str):
    for f in folders:
        spark.read.parquet(f).coalesce(1).write.mode("append").parquet(landing)


def test_quote_stream_equals_batch_across_restart(spark, sf01, tmp_path):
    payloads = read_table(spark, sf01, "daily_payloads")
    base = read_table(spark, sf01, "price_bars")
    parts = land_in_parts(payloads, "payload_id", 4, str(tmp_path / "parts"))
    landing, table, cp = str(tmp_path / "landing"), str(tmp_path / "bars"), str(tmp_path / "cp")
    copy_files(spark, parts[:2], landing)
    quote_stream.run_quote_stream(spark, landing, base, table, cp, max_files_per_trigger=1)
    copy_files(spark, parts[2:], landing)
    streamed = quote_stream.run_quote_stream(spark, landing, base, table, cp, max_files_per_trigger=1)
    expected = merge_quotes(base, payloads).select(*BAR_COLUMNS)
    assert sorted(streamed.collect()) == sorted(expected.collect())
    # A restart with nothing new applies nothing twice.
    again = quote_stream.run_quote_stream(spark, landing, base, table, cp, max_files_per_trigger=1)
    assert sorted(again.collect()) == sorted(expected.collect())


def test_minute_bars_and_sessions_stream_equal_batch(spark, sf001, tmp_path):
    trades = read_table(spark, sf001, "stock_trades")
    parts = land_in_parts(trades, "trade_id", 3, str(tmp_path / "parts"))
    landing = str(tmp_path / "landing")
    copy_files(spark, parts[:1], landing)
    trade_stream.run_minute_bars(spark, landing, str(tmp_path / "mb"), str(tmp_path / "cp_mb"))
    trade_stream.run_sessions(spark, landing, str(tmp_path / "ss"), str(tmp_path / "cp_ss"))
    copy_files(spark, parts[1:], landing)
    bars = trade_stream.run_minute_bars(spark, landing, str(tmp_path / "mb"), str(tmp_path / "cp_mb"), max_files_per_trigger=1)
    sessions = trade_stream.run_sessions(spark, landing, str(tmp_path / "ss"), str(tmp_path / "cp_ss"), max_files_per_trigger=1)
    assert sorted(bars.collect()) == sorted(trade_ops.minute_bars(trades).select(*trade_stream.MINUTE_BAR_COLUMNS).collect())
    assert sorted(sessions.collect()) == sorted(trade_ops.activity_sessions(trades).select(*trade_stream.SESSION_COLUMNS).collect())


def test_kept_bars_grow_only_in_touched_months(spark, sf01, tmp_path):
    table_path = str(tmp_path / "bars")
    base, payloads = read_table(spark, sf01, "price_bars"), read_table(spark, sf01, "daily_payloads")
    table = KeptTable(spark, table_path, "daily_kline")
    table.start(loads.with_arrival(base))

    def files():
        return {part.name: sorted(f.name for f in part.iterdir()) for part in (tmp_path / "bars").iterdir() if part.is_dir()}

    before = files()
    result = loads.load_daily_quotes(spark, sf01, table_path=table_path)
    expected = sorted(merge_quotes(base, payloads).select(*BAR_COLUMNS).collect())
    assert sorted(result.collect()) == expected
    after = files()
    assert all(set(names) <= set(after[part]) for part, names in before.items())
    months = {f"part={r[0]:%Y-%m}" for r in payloads.select("trade_date").distinct().collect()}
    assert {part for part in after if after[part] != before.get(part)} <= months
    # The same payloads again change no bar.
    assert sorted(loads.load_daily_quotes(spark, sf01, table_path=table_path).collect()) == expected
    assert files() == after


def test_a_repeated_batch_counts_once(spark, sf001, tmp_path):
    """What a sink has written before a failure stays, and the batch runs again."""
    trades = read_table(spark, sf001, "stock_trades").select("trade_id", F.trim("symbol").alias("symbol"), "traded_at", "price", "quantity")
    store = str(tmp_path / "trades")
    trade_stream.store_new_trades(spark, store, trades.where("trade_id % 3 = 0"), 0)
    again = trade_stream.store_new_trades(spark, store, trades.where("trade_id % 3 < 2"), 0)
    assert again.count() == trades.where("trade_id % 3 < 2").distinct().count()
    later = trade_stream.store_new_trades(spark, store, trades, 1)
    assert later.count() == trades.where("trade_id % 3 = 2").distinct().count()


def test_bars_hold_each_trade_once_after_a_lost_checkpoint(spark, sf001, tmp_path):
    """The partial bars are all that is stored, so the trades are written once."""
    trades = read_table(spark, sf001, "stock_trades")
    landing, out = str(tmp_path / "landing"), tmp_path / "bars"
    parts = land_in_parts(trades, "trade_id", 3, str(tmp_path / "parts"))
    copy_files(spark, parts[:2], landing)
    trade_stream.run_minute_bars(spark, landing, str(out), str(tmp_path / "first"), max_files_per_trigger=1)
    copy_files(spark, parts[2:], landing)
    bars = trade_stream.run_minute_bars(spark, landing, str(out), str(tmp_path / "second"))
    assert sorted(bars.collect()) == sorted(trade_ops.minute_bars(trades).select(*trade_stream.MINUTE_BAR_COLUMNS).collect())
    assert [p.name for p in out.iterdir()] == ["partial"]
    held = spark.read.parquet(str(out / "partial")).select(F.explode("trade_ids").alias("trade_id"))
    counted = trades.where("quantity is not null").select("trade_id").distinct()
    assert held.count() == counted.count() == held.join(counted, "trade_id").count()
