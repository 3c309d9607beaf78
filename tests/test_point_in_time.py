"""Bar versions, fundamentals as they were known, and gaps in them, against row-at-a-time versions."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest

from marketlake.plans import loads
from marketlake.plans import queries as q
from tests import brute
from tests.conftest import assert_same, data_dir

FOLDERS = ["sf0.001", "odd"]
MEASURES = ["open", "high", "low", "close", "volume"]


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_bar_versions(spark, folder):
    root = data_dir(folder)
    landed = collections.defaultdict(dict)
    for row in sorted(brute.valid_quotes(root), key=lambda r: r["order"]):
        landed[row["stock_code"], row["trade_date"]][row["order"][0]] = tuple(row[m] for m in MEASURES)
    stored = {(b["stock_code"], b["trade_date"]): tuple(b[m] for m in MEASURES) for b in brute.rows(root, "price_bars")}
    expected = []
    for key in stored.keys() | landed.keys():
        states = ([(None, stored[key])] if key in stored else []) + sorted(landed[key].items())
        versions = [s for i, s in enumerate(states) if i == 0 or s[1] != states[i - 1][1]]
        for i, (since, state) in enumerate(versions):
            until = versions[i + 1][0] if i + 1 < len(versions) else None
            expected.append((*key, i + 1, *state, since, until, until is None))
    found = q.price_bar_versions(spark, root)
    assert_same(found.collect(), expected)
    current = found.where("is_current").select("stock_code", "trade_date", *MEASURES)
    assert_same(current.collect(), loads.load_daily_quotes(spark, root).select(*current.columns).distinct().collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarterly_profit_gaps(spark, folder):
    root = data_dir(folder)
    figures = {tuple(r[:3]): r for r in loads.consolidate_quarterly_profit(spark, root).collect()}
    turnover = collections.defaultdict(Decimal)
    for bar in brute.rows(root, "price_bars"):
        day = bar["trade_date"]
        turnover[bar["stock_code"], day.year, f"Q{(day.month + 2) // 3}"] += (bar["close"] or 0) * bar["volume"]
    asked = collections.Counter(p["stock_code"] for p in brute.rows(root, "statement_payloads"))
    answered = collections.Counter()
    for payload in brute.rows(root, "statement_payloads"):
        body = brute.load_json(payload["body"])
        answered[payload["stock_code"]] += isinstance(body, dict) and body.get("status") == 200 and bool(body.get("data"))
    expected = []
    for key, value in turnover.items():
        row = figures.get(key)
        missing = 6 if row is None else sum(v is None for v in row[4:10])
        if missing and (2023, "Q1") <= key[1:] <= (2025, "Q4"):
            expected.append((*key, missing, row and row.source, asked[key[0]], answered[key[0]], value))
    assert_same(q.quarterly_profit_gaps(spark, root).collect(), expected)
