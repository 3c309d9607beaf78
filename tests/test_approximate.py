"""Approximate queries stay within their stated tolerances of the exact answers."""

from __future__ import annotations

import collections
import math

import pytest

from marketlake.plans import queries as q
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def distinct_trades(root):
    seen = {}
    for t in brute.rows(root, "stock_trades"):
        seen[t["trade_id"]] = dict(t, symbol=brute.clean(t["symbol"]))
    return list(seen.values())


def rank_ok(values: list, v, qtl: float) -> bool:
    """``v`` is one of ``values`` and some position of it lies within 0.01 n (at least 1) of q n."""
    s = sorted(values)
    n = len(s)
    tol = max(1.0, 0.01 * n)
    target = qtl * n
    positions = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(positions) and any(abs(p - target) <= tol + 1 for p in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_symbols_per_day(spark, folder):
    root = data_dir(folder)
    exact = collections.defaultdict(set)
    for t in brute.rows(root, "stock_trades"):
        exact[t["traded_at"].date()].add(brute.clean(t["symbol"]))
    got = {r.trade_date: r.symbols for r in q.approx_distinct_symbols_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for d, syms in exact.items():
        assert abs(got[d] - len(syms)) <= max(1, 0.05 * len(syms))


@pytest.mark.parametrize("folder", FOLDERS)
def test_trade_size_quantiles(spark, folder):
    root = data_dir(folder)
    per = collections.defaultdict(list)
    for t in distinct_trades(root):
        if t["quantity"] is not None:
            per[t["symbol"]].append(t["quantity"])
    got = {r.symbol: r for r in q.approx_trade_size_quantiles(spark, root).collect()}
    assert set(got) == set(per)
    for s, vals in per.items():
        assert got[s].n == len(vals)
        assert rank_ok(vals, got[s].p50, 0.5) and rank_ok(vals, got[s].p99, 0.99)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    root = data_dir(folder)
    counts = collections.Counter(t["symbol"] for t in distinct_trades(root))
    total = sum(counts.values())
    got = {r.symbol: r.share for r in q.heavy_hitter_symbols(spark, root).collect()}
    for s, c in counts.items():
        share = c / total
        if share >= 0.055:
            assert s in got
        if share < 0.045:
            assert s not in got
        if s in got:
            assert abs(got[s] - share) <= 0.005


@pytest.mark.parametrize("folder", FOLDERS)
def test_return_quantiles(spark, folder):
    root = data_dir(folder)
    per = collections.defaultdict(list)
    for r in q.daily_change(spark, root).collect():
        per[r.trade_date].append(float(r.change_percent))
    got = {r.trade_date: r for r in q.approx_return_quantiles(spark, root).collect()}
    assert set(got) == set(per)
    for d, vals in per.items():
        g = got[d]
        assert g.n == len(vals)
        for v, qtl in ((g.p05, 0.05), (g.p50, 0.5), (g.p95, 0.95)):
            assert not math.isnan(v) and rank_ok(vals, v, qtl)
