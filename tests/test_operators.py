"""Hand-computed operator cases (inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.functions.numeric import pct_change, ratio_round
from marketlake.operators import merge, movers, prices, sectors, trades
from marketlake.tables import schema_of

D = dt.date
T0 = dt.datetime(2026, 1, 1)


def bars(spark, rows):
    def f(x):
        return None if x is None else float(x)

    full = [(c, d, f(o), f(h), f(lo), f(cl), v, c[:2], T0) for (c, d, o, h, lo, cl, v) in rows]
    df = spark.createDataFrame(full, "stock_code string, trade_date date, open double, high double, low double, close double, volume long, sector_code string, created_at timestamp_ntz")
    return df.select(
        "stock_code", "trade_date", *[F.col(c).cast("decimal(10,2)").alias(c) for c in ("open", "high", "low", "close")],
        "volume", "sector_code", "created_at",
    )


def stocks(spark, rows):
    return spark.createDataFrame([(c, n, "TSE", ind, None, T0) for c, n, ind in rows], schema_of("listed_stocks"))


def test_exact_half_away_rounding(spark):
    df = spark.createDataFrame([("1.005", "1"), ("-1.005", "1"), ("2", "3"), ("1", "0")], "n string, d string")
    out = df.select(ratio_round(F.col("n").cast("decimal(10,3)"), F.col("d").cast("decimal(10,2)"), num_scale=3).alias("r")).collect()
    assert [r.r for r in out] == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.67"), None]


def test_daily_change_skips_bad_closes(spark):
    b = bars(spark, [("1101", D(2024, 1, 2), 1, 1, 1, 100, 1), ("1101", D(2024, 1, 3), 1, 1, 1, 0, 1),
                     ("1101", D(2024, 1, 4), 1, 1, 1, 110, 1), ("1102", D(2024, 1, 4), 1, 1, 1, None, 1)])
    rows = prices.daily_change(b).collect()
    assert [(r.trade_date, r.prev_close, r.change_amount, r.change_percent) for r in rows] == [
        (D(2024, 1, 4), Decimal("100.00"), Decimal("10.00"), Decimal("10.00"))
    ]


def test_rankings_without_sign_filter(spark):
    day0, day1 = D(2024, 1, 2), D(2024, 1, 3)
    rows = []
    for code, new in [("A001", 105.0), ("B001", 105.0), ("C001", 98.0), ("D001", 100.004)]:
        rows += [(code, day0, 1, 1, 1, 100.0, 1), (code, day1, 1, 1, 1, new, 1)]
    ranked = movers.top50_history(bars(spark, rows), stocks(spark, [("A001", "Alpha", None)])).collect()
    g = [r.stock_code for r in sorted(ranked, key=lambda r: r.rank) if r.category == "gainer"]
    lo = [r.stock_code for r in sorted(ranked, key=lambda r: r.rank) if r.category == "loser"]
    assert g == ["A001", "B001", "C001"] and lo == ["C001", "A001", "B001"]
    names = {r.stock_code: r.name for r in ranked}
    assert names["A001"] == "Alpha" and names["B001"] == "B001"


def test_one_day_ranking_equals_history(spark, sf01):
    from marketlake.tables import read_table

    b = read_table(spark, sf01, "price_bars")
    s = read_table(spark, sf01, "listed_stocks")
    one = movers.daily_top50(b, s, "2026-03-31").collect()
    hist = movers.top50_history(b, s).where(F.col("trade_date") == D(2026, 3, 31)).collect()
    assert sorted(one) == sorted(hist)


def test_refresh_equals_full_recompute(spark):
    base = [("A001", D(2024, 1, d), 1, 1, 1, 100.0 + d, 1) for d in range(2, 8)]
    base += [("B001", D(2024, 1, d), 1, 1, 1, 50.0 - d, 1) for d in range(2, 8)]
    before = bars(spark, base)
    changed = [r if r[1] != D(2024, 1, 5) or r[0] != "A001" else (r[0], r[1], 1, 1, 1, 90.0, 1) for r in base]
    after = bars(spark, changed)
    s = stocks(spark, [])
    refreshed = movers.refresh_rankings(before, after, s).collect()
    full = movers.top50_history(after, s).where(F.col("trade_date") >= D(2024, 1, 5)).collect()
    assert sorted(refreshed) == sorted(full) and len(refreshed) > 0
    batch = after.where(F.col("trade_date") == D(2024, 1, 5)).select("stock_code", "trade_date", "open", "high", "low", "close", "volume")
    start = spark.range(1).select(movers.earliest_batch_change(before, batch).alias("d")).collect()[0].d
    assert start == D(2024, 1, 5)


def test_sector_vwap_null_price_and_monday(spark):
    b = bars(spark, [
        ("1101", D(2024, 1, 5), 10, 10, 10, 10, 100), ("1102", D(2024, 1, 5), None, 20, 20, 20, 300),
        ("1101", D(2024, 1, 8), 10, 10, 10, 11, 100),
    ])
    s = stocks(spark, [("1101", "a", "Cement"), ("1102", "b", "Cement")])
    sec = spark.createDataFrame([("01", "Cement", None, 1)], schema_of("sector_codes"))
    rows = {r.trade_date: r for r in sectors.daily_sector_bars(b, s, sec).collect()}
    fri = rows[D(2024, 1, 5)]
    assert (fri.open_price, fri.close_price, fri.volume, fri.amount, fri.trades) == (
        Decimal("2.50"), Decimal("17.50"), 400, Decimal("400.00"), 2
    )
    assert rows[D(2024, 1, 8)].change_pct is None
    hist = {r.trade_date: r for r in sectors.rebuild_sector_history(b, s, sec).collect()}
    # Against the previous stored bar instead: (11 - 17.5) / 17.5 * 100 = -37.142857...
    assert hist[D(2024, 1, 8)].change_pct == Decimal("-37.14")


def test_volatility_case(spark):
    b = bars(spark, [("1101", D(2024, 1, d), 1, 1, 1, c, 1) for d, c in [(2, 100.0), (3, 110.0), (4, 99.0)]])
    r = prices.volatility(b, "2024-01-31", 30).collect()[0]
    assert (r.n_prices, r.mean_return, r.volatility) == (3, 0.0, 10.0)


def test_price_asof_cutoff(spark):
    b = bars(spark, [("1101", D(2024, 1, 31), 1, 1, 1, 5, 1), ("1101", D(2024, 2, 1), 1, 1, 1, 6, 1)])
    r = prices.price_asof(b, "2024-03-31", 30).collect()
    assert [(x.trade_date, x.close) for x in r] == [(D(2024, 1, 31), Decimal("5.00"))]


def test_merge_updates_nulls_and_keeps_insert_only(spark):
    target = spark.createDataFrame([("01", D(2024, 1, 2), 1.0, 400, 400)], "k string, d date, p double, volume long, amount long")
    batch = spark.createDataFrame([("01", D(2024, 1, 2), None, 500, 500), ("02", D(2024, 1, 2), 2.0, 7, 7)],
                                  "k string, d date, p double, volume long, amount long")
    out = merge.merge_by_key(target, batch, ["k", "d"], ["p", "volume"], {"amount": merge.batch_col("amount")})
    rows = {r.k: r for r in out.collect()}
    assert (rows["01"].p, rows["01"].volume, rows["01"].amount) == (None, 500, 400)
    assert (rows["02"].p, rows["02"].amount) == (2.0, 7)
    again = merge.merge_by_key(out, batch, ["k", "d"], ["p", "volume"], {"amount": merge.batch_col("amount")})
    assert sorted(again.collect()) == sorted(out.collect())


def test_replace_slices_clears_empty_slice(spark):
    schema = "trade_date date, category string, rank int"
    target = spark.createDataFrame([(D(2024, 1, 2), "gainer", 1), (D(2024, 1, 3), "gainer", 1)], schema)
    slices = spark.createDataFrame([(D(2024, 1, 2), "gainer")], "trade_date date, category string")
    out = merge.replace_slices(target, spark.createDataFrame([], schema), slices, ["trade_date", "category"]).collect()
    assert [r.trade_date for r in out] == [D(2024, 1, 3)]


def test_sync_industry(spark):
    s = stocks(spark, [("1101", "a", None), ("1102", "b", "Steel"), ("1103", "c", "Steel")])
    feed = spark.createDataFrame([("1101", "Cement"), ("1102", "Steel"), ("1103", "Glass"), ("9999", "X")],
                                 "stock_code string, feed_industry string")
    rows = {r.stock_code: (r.industry, r.changed) for r in merge.sync_stock_industry(s, feed).collect()}
    assert rows == {"1101": ("Cement", True), "1102": ("Steel", False), "1103": ("Glass", True)}


def test_sessions_and_duplicates(spark):
    def t(tid, sym, minute, qty=100):
        return (tid, sym, dt.datetime(2024, 1, 2, 9, 0) + dt.timedelta(minutes=minute), Decimal("10.00"), qty, "buy")

    rows = [t(1, "1101", 0), t(2, "1101 ", 4), t(2, "1101 ", 4), t(3, "1101", 9), t(4, "1101", 13.99, None),
            t(5, "1101", 59), t(6, "1101", 61)]
    df = spark.createDataFrame(rows, schema_of("stock_trades"))
    got = sorted((r.session_start.minute, r.session_end.minute, r.trades, r.volume) for r in trades.activity_sessions(df).collect())
    assert got == [(0, 4, 2, 200), (9, 13, 2, 100), (59, 1, 2, 200)]


def test_rankings_pass_their_checks(spark, sf01):
    from marketlake.operators import audits
    from marketlake.tables import read_table

    ranked = movers.top50_history(read_table(spark, sf01, "price_bars"), read_table(spark, sf01, "listed_stocks"))
    assert {r.rule: r.violations for r in audits.ranking_violations(ranked).collect()} == {
        "duplicate_key": 0, "rank_out_of_range": 0, "unknown_category": 0, "null_stock_code": 0,
    }
    bad = spark.createDataFrame([(D(2024, 1, 2), "gainer", 51, "1101"), (D(2024, 1, 2), "other", 1, None),
                                 (D(2024, 1, 2), "other", 1, "1102")],
                                "trade_date date, category string, rank int, stock_code string")
    assert {r.rule: r.violations for r in audits.ranking_violations(bad).collect()} == {
        "duplicate_key": 1, "rank_out_of_range": 1, "unknown_category": 2, "null_stock_code": 1,
    }


def test_time_then_id_key_orders_like_the_pair(spark):
    from marketlake.functions.numeric import time_then_id_key

    rows = [
        (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), 5),
        (dt.datetime(2024, 1, 2, 9, 0), -(2**63)),
        (dt.datetime(2024, 1, 2, 9, 0), -1),
        (dt.datetime(2024, 1, 2, 9, 0), 2**63 - 1),
        (dt.datetime(2024, 1, 2, 9, 0, 0, 1), -(2**63)),
        (dt.datetime(2124, 6, 1), 0),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, id long")
    got = [(r.ts, r.id) for r in df.orderBy(time_then_id_key(F.col("ts"), F.col("id"))).collect()]
    assert got == sorted(rows)
