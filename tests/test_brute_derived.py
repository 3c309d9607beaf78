"""Derived queries agree with row-at-a-time versions built on the brute-force loads."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest

from marketlake.plans import loads
from marketlake.plans import queries as q
from tests import brute
from tests.conftest import assert_same, data_dir, duck
from marketlake.operators import prices

FOLDERS = ["sf0.01", "odd"]


def qidx(year, quarter):
    return year * 4 + int(quarter[1]) - 1


def pct(cur: Decimal, prev: Decimal) -> Decimal:
    return brute.half_away((cur - prev) / prev * 100)


@pytest.mark.parametrize("folder", FOLDERS)
def test_margin_trend_and_eps_ttm(spark, folder):
    root = data_dir(folder)
    rows = brute.quarterly(root)
    by = {(r[0], qidx(r[1], r[2])): r for r in rows}
    trend = []
    for r in rows:
        p = by.get((r[0], qidx(r[1], r[2]) - 1))
        g = None if p is None or r[5] is None or p[5] is None else r[5] - p[5]
        a = None if p is None or r[8] is None or p[8] is None else r[8] - p[8]
        trend.append((r[0], r[1], r[2], r[5], g, r[8], a))
    assert_same(q.margin_trend(spark, root).collect(), trend)
    ttm = []
    for r in rows:
        four = [by.get((r[0], qidx(r[1], r[2]) - i)) for i in range(4)]
        if all(x is not None and x[9] is not None for x in four):
            ttm.append((r[0], r[1], r[2], sum(x[9] for x in four)))
    assert_same(q.eps_trailing_four(spark, root).collect(), ttm)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarterly_with_latest_price(spark, folder):
    root = data_dir(folder)
    latest = {}
    for b in brute.rows(root, "price_bars"):
        if b["stock_code"] not in latest or b["trade_date"] > latest[b["stock_code"]]["trade_date"]:
            latest[b["stock_code"]] = b
    expected = []
    for r in brute.quarterly(root):
        b = latest.get(r[0])
        expected.append((r[0], r[3], r[1], r[2], r[4], r[8], r[5], b and b["close"], b and b["trade_date"]))
    assert_same(q.quarterly_with_latest_price(spark, root).collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_institutional_recent_and_flow_join(spark, folder):
    root = data_dir(folder)
    flows = brute.flows(root)
    cutoff = dt.date(2026, 5, 15) - dt.timedelta(days=30)
    assert_same(q.institutional_recent(spark, root).collect(), [f for f in flows if f[1] >= cutoff])
    bars = sorted(brute.merged_bars(root, dt.datetime(2026, 5, 15)), key=lambda b: (b[0], b[1]))
    prev, change = {}, {}
    for b in bars:
        if b[5] is None or b[5] <= 0:
            continue
        if b[0] in prev:
            change[(b[0], b[1])] = pct(b[5], prev[b[0]])
        prev[b[0]] = b[5]
    expected = [(f[0], f[1], change[(f[0], f[1])], *f[2:]) for f in flows if (f[0], f[1]) in change]
    assert_same(q.flow_return_join(spark, root).collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_index_queries(spark, folder):
    root = data_dir(folder)
    bars = sorted(brute.index_bars(root), key=lambda b: (b[0], b[1]))
    changes, last = [], {}
    for b in bars:
        if b[0] in last:
            p = last[b[0]]
            changes.append((b[0], b[1], b[5], p, None if p == 0 else pct(b[5], p)))
        last[b[0]] = b[5]
    assert_same(q.index_daily_change(spark, root).collect(), changes)
    marks = {}
    for r in brute.rows(root, "index_history"):
        sym = {"^TWII": "TWII", "^DJI": "DJI", "^IXIC": "IXIC", "^SOX": "SOX"}.get(r["ticker"])
        if sym:
            marks[sym] = max(marks.get(sym, r["ts"].date()), r["ts"].date())
    assert_same(q.index_watermarks(spark, root).collect(), list(marks.items()))
    twii = {c[1]: c[4] for c in changes if c[0] == "TWII"}
    expected = []
    for r in duck(root).execute(prices.DAILY_CHANGE_SQL).fetchall():
        if r[1] in twii and twii[r[1]] is not None:
            change = Decimal(str(r[5]))
            expected.append((r[0], r[1], change, twii[r[1]], change - twii[r[1]]))
    got = [r for r in q.stock_vs_index_change(spark, root).collect() if r.index_change_pct is not None]
    assert_same(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sector_breadth(spark, folder):
    root = data_dir(folder)
    sectors = {r["name"]: r["code"] for r in brute.rows(root, "sector_codes")}
    member = {s["stock_code"]: sectors[s["industry"]] for s in brute.rows(root, "listed_stocks")
              if s["industry"] in sectors and s["industry"] != ""}
    agg = collections.defaultdict(lambda: [0, 0, 0])
    for r in duck(root).execute(prices.DAILY_CHANGE_SQL).fetchall():
        if r[0] in member:
            k = agg[(member[r[0]], r[1])]
            k[0 if r[5] > 0 else 1 if r[5] < 0 else 2] += 1
    expected = [(s, d, a, b, c, (a - b) / (a + b + c)) for (s, d), (a, b, c) in agg.items()]
    assert_same(q.sector_breadth(spark, root).collect(), expected)


def quarterly_valid_margin_rows(root):
    import csv
    import re

    for f in brute.rows(root, "quarterly_files"):
        if f["kind"] != "margins":
            continue
        text = f["body"].lstrip("﻿")
        lines = re.split(r"\r\n|\r|\n", text)
        header = [brute.clean(h, True) for h in next(csv.reader([lines[0]]))]
        for n, line in enumerate(lines[1:]):
            if not line:
                continue
            rec = dict(zip(header, [brute.clean(c, True) for c in next(csv.reader([line]))]))
            if not brute.CODE.fullmatch(rec.get("公司代號") or "") or not brute.INT.fullmatch(rec.get("年度") or ""):
                continue
            try:
                brute.dec(rec.get("營業收入(百萬元)"))
                for h in brute.MARGINS:
                    brute.dec(rec.get(h), commas=False)
            except brute.Bad:
                continue
            yield rec["公司代號"], int(rec["年度"]) + 1911, "Q" + rec["季別"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_audit_log(spark, folder):
    root = data_dir(folder)
    t = dt.datetime(2026, 5, 15)
    quote_counts = collections.Counter(r["order"][1] for r in brute.valid_quotes(root))
    flow_counts = collections.Counter()
    for p in brute.rows(root, "daily_payloads"):
        if p["feed"] != "INST_ALL":
            continue
        doc = brute.load_json(p["body"])
        if not isinstance(doc, dict) or doc.get("stat") != "OK":
            continue
        for cells in doc.get("data") or []:
            if len(cells) < 19 or not brute.CODE.fullmatch(brute.clean(cells[0]) or ""):
                continue
            try:
                [brute.integer(cells[j]) for j in (4, 10, 16, 18)]
            except brute.Bad:
                continue
            flow_counts[p["payload_id"]] += 1
    existing = [tuple(r.values()) for r in brute.rows(root, "fetch_log")]
    new = []
    for p in brute.rows(root, "daily_payloads"):
        n = flow_counts[p["payload_id"]] if p["feed"] == "INST_ALL" else quote_counts[p["payload_id"]]
        table = "institutional_investors" if p["feed"] == "INST_ALL" else "daily_kline"
        new.append((table, p["feed"], p["trade_date"], p["trade_date"], "ok" if n > 0 else "fail", n, None, t))
    assert_same(loads.load_audit_log(spark, root, t).collect(), existing + new)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sector_cleanup_migration(spark, folder):
    root = data_dir(folder)
    t = dt.datetime(2026, 5, 15)
    expected = [(r["code"], r["name"], t) for r in brute.rows(root, "sector_codes") if r["code"] not in ("10", "17", "98")]
    assert_same(loads.sector_cleanup_migration(spark, root, t).collect(), expected)


def test_refresh_rankings_equal_full_history_from_first_change(spark, sf01):
    from marketlake.operators import movers
    from marketlake.plans.loads import merge_quotes
    from marketlake.tables import read_table
    from pyspark.sql import functions as F

    bars = read_table(spark, sf01, "price_bars")
    after = merge_quotes(bars, read_table(spark, sf01, "daily_payloads"))
    start = spark.range(1).select(movers.changed_keys_start(bars, after).alias("d")).collect()[0].d
    got = loads.refresh_rankings_after_corrections(spark, sf01).collect()
    expected = movers.top50_history(after, read_table(spark, sf01, "listed_stocks")).where(F.col("trade_date") >= start)
    assert got and min(r.trade_date for r in got) >= start
    assert sorted(got) == sorted(expected.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_institutional_flow_summary(spark, folder):
    root = data_dir(folder)
    lo, hi = dt.date(2026, 4, 15), dt.date(2026, 5, 15)
    acc = {}
    for code, day, *vals in brute.flows(root):
        if lo <= day <= hi:
            a = acc.setdefault(code, [0, 0, 0, 0, 0, day])
            for i, v in enumerate(vals):
                a[i] += v
            a[4] += 1
            a[5] = max(a[5], day)
    expected = [(c, *a) for c, a in acc.items()]
    assert_same(q.institutional_flow_summary(spark, root).collect(), expected)
