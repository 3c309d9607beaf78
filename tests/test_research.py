"""Indicators, profit, alerts and research tables against plain row-at-a-time versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marketlake.operators import alerts, indicators, profit
from marketlake.plans import queries as q
from marketlake.streaming import trade_stream
from marketlake.tables import read_table
from tests.conftest import assert_same, data_dir
from tests.test_streaming import copy_files, land_in_parts


def lines_of_bars(bars):
    lines = defaultdict(dict)
    for r in bars.where("close > 0").collect():
        lines[r.stock_code][r.trade_date] = r
    return {code: [line[day] for day in sorted(line)] for code, line in lines.items()}


def indicators_by_hand(line):
    fast = slow = signal = up = down = None
    k = d = 50.0
    closes, rises = [], []
    for i, bar in enumerate(line):
        close = float(bar.close)
        closes.append(close)
        step = lambda old, new, n: new if old is None else old + 2 * (new - old) / (n + 1)
        fast, slow = step(fast, close, 12), step(slow, close, 26)
        signal = step(signal, fast - slow, 9)
        lows = [float(b.low) for b in line[max(0, i - 8) : i + 1] if b.low is not None]
        highs = [float(b.high) for b in line[max(0, i - 8) : i + 1] if b.high is not None]
        if i >= 8 and lows and highs and max(highs) != min(lows):
            k = (2 * k + 100 * (close - min(lows)) / (max(highs) - min(lows))) / 3
            d = (2 * d + k) / 3
        if i:
            rises.append(close - closes[-2])
        if i == 14:
            up, down = sum(max(r, 0) for r in rises) / 14, sum(max(-r, 0) for r in rises) / 14
        elif i > 14:
            up, down = (13 * up + max(rises[-1], 0)) / 14, (13 * down + max(-rises[-1], 0)) / 14
        yield bar.stock_code, bar.trade_date, fast - slow, signal, k, d, 100 * up / (up + down) if i >= 14 and up + down else None


def test_indicators_match_the_recursion(spark, sf01):
    expected = [row for line in lines_of_bars(read_table(spark, sf01, "price_bars")).values() for row in indicators_by_hand(line)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in q.technical_indicators(spark, sf01).collect()}
    assert len(found) == len(expected) > 0
    for code, day, *values in expected:
        assert [v and round(v, 3) for v in found[code, day]] == pytest.approx([v and round(v, 3) for v in values], abs=2e-3), (code, day)


def test_indicators_of_a_price_that_never_moves(spark):
    bars = spark.range(20).selectExpr("'A' stock_code", "date_add(date'2024-01-01', cast(id as int)) trade_date", "5.0 high", "5.0 low", "5.0 close")
    assert {tuple(r)[2:] for r in indicators.technical_indicators(bars).collect()} == {(0.0, 0.0, 50.0, 50.0, None)}


def profit_by_hand(trades):
    """One share at a time in blocks: open shares wait in a queue for the other side."""
    known, rows = set(), []
    for t in trades:
        side = (t.side or "").strip().lower()
        if side in ("buy", "sell") and (t.quantity or 0) > 0 and t.trade_id not in known:
            known.add(t.trade_id)
            rows.append((t.symbol.strip(), t.traded_at, t.trade_id, t.price, t.quantity, 1 if side == "buy" else -1))
    queues, positions, days = defaultdict(deque), defaultdict(int), {}
    for symbol, at, _, price, quantity, sign in sorted(rows):
        earned, queue = Decimal(0), queues[symbol]
        positions[symbol] += sign * quantity
        while quantity and queue and queue[0][2] != sign:
            other, left, _ = queue.popleft()
            n = min(left, quantity)
            earned += n * (other - price) * sign
            quantity -= n
            if left > n:
                queue.appendleft((other, left - n, -sign))
        if quantity:
            queue.append((price, quantity, sign))
        before = days.get((symbol, at.date()), (0,))[0]
        days[symbol, at.date()] = (before + earned, positions[symbol], sum((p * n for p, n, _ in queue), Decimal(0)))
    return [(*key, *values) for key, values in days.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_profit_matches_a_queue_of_open_shares(spark, folder):
    trades = read_table(spark, data_dir(folder), "stock_trades")
    expected = profit_by_hand(trades.where("symbol is not null and traded_at is not null and price is not null").collect())
    assert expected
    assert_same(profit.trading_profit(trades.where("symbol is not null and traded_at is not null and price is not null")).collect(), expected)


def test_profit_of_short_sales_within_a_minute(spark):
    trades = spark.sql(
        "select i trade_id, 'A' symbol, cast(t as timestamp_ntz) traded_at, cast(p as decimal(10,2)) price, n quantity, s side from values "
        "(1, '2024-01-02 09:00:01', 10, 3, 'sell'), (2, '2024-01-02 09:00:01', 12, 2, 'SELL '), (3, '2024-01-03 09:00:00', 9, 4, 'buy'), "
        "(4, '2024-01-03 09:00:00', 8, 5, 'buy'), (5, '2024-01-04 09:00:00', 8, 0, 'buy'), (6, '2024-01-05 09:00:00', 7, 4, 'sell') as t(i, t, p, n, s)"
    )
    day = lambda d: dt.date(2024, 1, d)
    # Sold 3 at 10 and 2 at 12; bought back 4 at 9 and 1 at 8; the other 4 at 8 are sold at 7.
    expected = [("A", day(2), 0, -5, 54), ("A", day(3), 3 + 3 + 4, 4, 32), ("A", day(5), -4, 0, 0)]
    assert_same(profit.trading_profit(trades).collect(), expected)


def test_profit_exchanges_trades_twice_and_else_only_hours(spark, sf001):
    result = profit.trading_profit(read_table(spark, sf001, "stock_trades"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    keys = {re.sub(r"#\d+", "", k) for k in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)}
    of_trades, of_hours = {"symbol, hour", "symbol, side, hour"}, {"symbol", "symbol, side", "symbol, _groupingexpression"}
    assert keys == of_trades | of_hours


def alerts_by_hand(trades, lines, threshold):
    found = {}
    for t in sorted({(t.symbol.strip(), t.traded_at, t.trade_id, t.price) for t in trades}):
        symbol, at, _, price = t
        before = [b.close for b in lines.get(symbol, []) if b.trade_date < at.date()]
        if before:
            change = ((price - before[-1]) / before[-1] * 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(change) >= threshold:
                found.setdefault((symbol, at.date(), "up" if change > 0 else "down"), (at, price, before[-1], change))
    return [(*key, *values) for key, values in found.items()]


def test_alerts_match_a_search_whatever_the_batches(spark, sf001, tmp_path):
    trades, bars = read_table(spark, sf001, "stock_trades"), read_table(spark, sf001, "price_bars")
    expected = alerts_by_hand(trades.collect(), lines_of_bars(bars), 2)
    assert expected
    parts = land_in_parts(trades, "trade_id", 3, str(tmp_path / "parts"))
    landing = str(tmp_path / "landing")
    run = lambda: trade_stream.run_alerts(spark, landing, bars, str(tmp_path / "out"), str(tmp_path / "cp"), 2, max_files_per_trigger=1)
    copy_files(spark, parts[:1], landing)
    run()
    copy_files(spark, parts[1:], landing)
    assert_same(run().collect(), expected)
    assert_same(trade_stream.price_move_alerts(spark, sf001, 2).collect(), expected)


def test_a_close_of_the_same_day_raises_no_alert(spark):
    bars = spark.sql("select 'A' stock_code, date_add(date'2024-01-01', d) trade_date, cast(c as decimal(10,2)) close from values (0, 100), (1, null), (2, 50) as t(d, c)")
    trades = spark.sql("select i trade_id, s symbol, cast(t as timestamp_ntz) traded_at, cast(p as decimal(10,2)) price from values "
                       "(1, 'A', '2024-01-03 09:05:00', 105), (2, 'A', '2024-01-03 09:05:00', 106), (3, 'A', '2024-01-01 09:00:00', 200), (4, 'B', '2024-01-03 09:00:00', 1) as t(i, s, t, p)")
    assert [(r.direction, float(r.price), float(r.prev_close)) for r in alerts.first_moves(trades, bars).collect()] == [("up", 105, 100)]
