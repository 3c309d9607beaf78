"""Brute-force, row-at-a-time versions of the feed loads, written from the load rules.

They read the landed tables with pyarrow and use only the standard library, so
they share no code with the Spark jobs they check.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

CODE = re.compile(r"[0-9]{4}")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INT = re.compile(r"[+-]?[0-9]+")
WS = " \t\n\r\x0b\x0c　 "


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def clean(cell, quotes=False):
    if cell is None:
        return None
    chars = WS + ('"' if quotes else "")
    return cell.strip(chars)


class Bad(Exception):
    pass


def dec(cell, q="0.01", commas=True):
    c = clean(cell)
    if c is None or c in ("-", ""):
        return None
    t = c.replace(",", "") if commas else c
    if not DEC.fullmatch(t):
        raise Bad
    return Decimal(t).quantize(Decimal(q), ROUND_HALF_UP)


def integer(cell, missing=0):
    c = clean(cell)
    if c is None or c in ("-", ""):
        return missing
    t = c.replace(",", "")
    if not INT.fullmatch(t):
        raise Bad
    return int(t)


def load_json(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


TSE_POS = {"code": 0, "name": 1, "volume": 2, "open": 5, "high": 6, "low": 7, "close": 8}
TPEX_POS = {"code": 0, "name": 1, "close": 2, "open": 4, "high": 5, "low": 6, "volume": 7}


def quote_rows(root):
    """Yield (payload, position, cells) for usable quote bodies."""
    for p in rows(root, "daily_payloads"):
        doc = load_json(p["body"])
        if not isinstance(doc, dict):
            continue
        if p["feed"] == "TSE_ALL":
            tables = doc.get("tables")
            if doc.get("stat") != "OK" or not isinstance(tables, list) or len(tables) < 9:
                continue
            data = (tables[8] or {}).get("data") or []
        elif p["feed"] == "TPEX_ALL":
            if not isinstance(doc.get("aaData"), list):
                continue
            data = doc["aaData"]
        else:
            continue
        for i, cells in enumerate(data):
            yield p, i, cells


def check_quote(p, cells):
    """Return (reason, row) for one quote row."""
    pos = TSE_POS if p["feed"] == "TSE_ALL" else TPEX_POS
    if len(cells) < (9 if p["feed"] == "TSE_ALL" else 8):
        return "short_row", None
    code = clean(cells[0])
    if not CODE.fullmatch(code or ""):
        return "bad_code", None
    try:
        vals = {k: dec(cells[pos[k]]) for k in ("open", "high", "low", "close")}
        vals["volume"] = integer(cells[pos["volume"]])
    except Bad:
        return "bad_number", None
    if vals["close"] is None or vals["close"] == 0:
        return "no_close", None
    if vals["volume"] <= 0:
        return "no_volume", None
    vals.update(stock_code=code, name=clean(cells[1]), trade_date=p["trade_date"],
                order=(p["landed_at"], p["payload_id"], None))
    return None, vals


def quote_rejects(root):
    out = []
    for p, i, cells in quote_rows(root):
        reason, _ = check_quote(p, cells)
        if reason:
            out.append((p["payload_id"], i, p["feed"], p["trade_date"], cells[0] if cells else None, reason))
    return out


def valid_quotes(root):
    out = []
    for p, i, cells in quote_rows(root):
        reason, row = check_quote(p, cells)
        if row:
            row["order"] = (p["landed_at"], p["payload_id"], i)
            row["feed"] = p["feed"]
            out.append(row)
    return out


def last_per_key(items, key, order):
    best = {}
    for it in items:
        k = key(it)
        if k not in best or order(it) > order(best[k]):
            best[k] = it
    return best


def merged_bars(root, load_time):
    bars = {(r["stock_code"], r["trade_date"]): dict(r) for r in rows(root, "price_bars")}
    batch = last_per_key(valid_quotes(root), lambda r: (r["stock_code"], r["trade_date"]), lambda r: r["order"])
    for k, r in batch.items():
        cur = bars.get(k)
        if cur is None:
            cur = {"stock_code": k[0], "trade_date": k[1], "sector_code": k[0][:2], "created_at": load_time}
            bars[k] = cur
        for c in ("open", "high", "low", "close", "volume"):
            cur[c] = r[c]
    cols = ["stock_code", "trade_date", "open", "high", "low", "close", "volume", "sector_code", "created_at"]
    return [tuple(b[c] for c in cols) for b in bars.values()]


def flows(root):
    items = []
    for p in rows(root, "daily_payloads"):
        if p["feed"] != "INST_ALL":
            continue
        doc = load_json(p["body"])
        if not isinstance(doc, dict) or doc.get("stat") != "OK":
            continue
        for i, cells in enumerate(doc.get("data") or []):
            if len(cells) < 19 or not CODE.fullmatch(clean(cells[0]) or ""):
                continue
            try:
                vals = [integer(cells[j]) for j in (4, 10, 16, 18)]
            except Bad:
                continue
            items.append({"k": (clean(cells[0]), p["trade_date"]), "v": vals, "o": (p["landed_at"], p["payload_id"], i)})
    best = last_per_key(items, lambda r: r["k"], lambda r: r["o"])
    return [(*k, *r["v"]) for k, r in best.items()]


def csv_lines(body):
    text = body[1:] if body.startswith("﻿") else body
    lines = re.split(r"\r\n|\r|\n", text)
    for n, line in enumerate(lines):
        if n == 0 or line == "":
            continue
        yield n, next(csv.reader([line]))


REV_AMOUNTS = {"revenue": 5, "revenue_last_month": 6, "revenue_ytd": 10}
REV_PCTS = {"revenue_mom": 8, "revenue_yoy": 9, "revenue_ytd_yoy": 12}


def revenue_lines(root, market):
    out = []
    for f in rows(root, "revenue_files"):
        if f["market"] != market:
            continue
        for n, cells in csv_lines(f["body"]):
            if len(cells) < 14:
                continue
            code = clean(cells[2], True)
            if not CODE.fullmatch(code or ""):
                continue
            try:
                vals = {}
                for k, i in REV_AMOUNTS.items():
                    c = clean(cells[i], True)
                    if c in ("-", ""):
                        vals[k] = None
                    else:
                        t = c.replace(",", "")
                        if not INT.fullmatch(t):
                            raise Bad
                        vals[k] = Decimal(t).quantize(Decimal("0.01"))
                for k, i in REV_PCTS.items():
                    vals[k] = dec(clean(cells[i], True), commas=False)
            except Bad:
                continue
            vals.update(stock_code=code, year_month=clean(cells[1], True), stock_name=clean(cells[3], True),
                        industry=clean(cells[4], True), order=(f["landed_at"], f["file_id"], n))
            out.append(vals)
    return out


REV_COLS = ["stock_code", "year_month", "stock_name", "industry", "revenue", "revenue_last_month", "revenue_mom",
            "revenue_yoy", "revenue_ytd", "revenue_ytd_yoy"]


def monthly_revenue(root, market="TSE"):
    best = last_per_key(revenue_lines(root, market), lambda r: (r["stock_code"], r["year_month"]), lambda r: r["order"])
    return [tuple(r[c] for c in REV_COLS) for r in best.values()]


def synced_stocks(root):
    lines = [r for r in revenue_lines(root, "TSE") if r["industry"] != ""]
    feed = last_per_key(lines, lambda r: r["stock_code"], lambda r: r["order"])
    out = []
    for s in rows(root, "listed_stocks"):
        f = feed.get(s["stock_code"])
        stored = s["industry"]
        change = f is not None and (stored is None or stored == "" or stored != f["industry"])
        out.append((s["stock_code"], s["stock_name"], s["market"], f["industry"] if change else stored,
                    s["list_date"], s["created_at"], change))
    return out


MARGINS = ["毛利率(%)(營業毛利)/(營業收入)", "營業利益率(%)(營業利益)/(營業收入)",
           "稅前純益率(%)(稅前純益)/(營業收入)", "稅後純益率(%)(稅後純益)/(營業收入)"]


def quarterly(root):
    kinds = {"margins": [], "eps": []}
    for f in rows(root, "quarterly_files"):
        text = f["body"][1:] if f["body"].startswith("﻿") else f["body"]
        lines = [x for x in re.split(r"\r\n|\r|\n", text)]
        header = [clean(h, True) for h in next(csv.reader([lines[0]]))]
        for n, line in enumerate(lines):
            if n == 0 or line == "":
                continue
            cells = next(csv.reader([line]))
            rec = {h: (clean(cells[i], True) if i < len(cells) else None) for i, h in enumerate(header)}
            code = rec.get("公司代號")
            if not CODE.fullmatch(code or "") or not INT.fullmatch(rec.get("年度") or ""):
                continue
            key = (code, int(rec["年度"]) + 1911, "Q" + (rec.get("季別") or ""))
            try:
                if f["kind"] == "margins":
                    vals = [rec.get("公司名稱"), dec(rec.get("營業收入(百萬元)"))] + [dec(rec.get(h), commas=False) for h in MARGINS]
                else:
                    dec(rec.get("營業收入"))
                    vals = [dec(rec.get("基本每股盈餘(元)"), commas=False)]
            except Bad:
                continue
            kinds[f["kind"]].append({"k": key, "v": vals, "o": (f["landed_at"], f["file_id"], n)})
    m = last_per_key(kinds["margins"], lambda r: r["k"], lambda r: r["o"])
    e = last_per_key(kinds["eps"], lambda r: r["k"], lambda r: r["o"])
    return [(*k, *r["v"], e[k]["v"][0] if k in e else None) for k, r in m.items()]


def half_away(x: Decimal, q="0.01") -> Decimal:
    return x.quantize(Decimal(q), ROUND_HALF_UP)


def statements(root):
    types = ["Revenue", "GrossProfit", "OperatingIncome", "PreTaxIncome", "IncomeAfterTaxes", "EPS"]
    per_key = {}
    for p in rows(root, "statement_payloads"):
        doc = load_json(p["body"])
        if not isinstance(doc, dict) or doc.get("status") != 200:
            continue
        dates, first = {}, {}
        for i, it in enumerate(doc.get("data") or []):
            if it.get("type") not in types or not it.get("date"):
                continue
            d = dt.date.fromisoformat(it["date"])
            first.setdefault(d, i)
            dates.setdefault(d, {})[it["type"]] = None if it.get("value") is None else Decimal(str(it["value"]))
        chosen = {}
        for d, vals in dates.items():
            q = (d.year, f"Q{(d.month - 1) // 3 + 1}")
            if q not in chosen or first[d] > first[chosen[q]]:
                chosen[q] = d
        for q, d in chosen.items():
            v = dates[d]
            rev = v.get("Revenue")

            def margin(item):
                x = v.get(item)
                if rev is None or x is None or rev == 0 or x == 0:
                    return None
                return half_away(x / rev * 100)

            row = (rev.quantize(Decimal("0.01")) if rev is not None else None,
                   margin("GrossProfit"), margin("OperatingIncome"), margin("PreTaxIncome"), margin("IncomeAfterTaxes"),
                   half_away(v["EPS"]) if v.get("EPS") is not None else None)
            key = (p["stock_code"], *q)
            order = (p["requested_at"], p["request_id"])
            if key not in per_key or order > per_key[key][0]:
                per_key[key] = (order, row)
    return [(k[0], k[1], k[2], None, *r) for k, (_, r) in per_key.items()]


def index_bars(root, cutoff=dt.date(2025, 12, 31), end=dt.date(2026, 5, 15)):
    symbols = {"^TWII": "TWII", "^DJI": "DJI", "^IXIC": "IXIC", "^SOX": "SOX"}
    cleaned = []
    for i, r in enumerate(rows(root, "index_history")):
        if r["ticker"] not in symbols:
            continue
        px = [half_away(Decimal(repr(r[c]))) for c in ("Open", "High", "Low", "Close")]
        vol = 0 if r["Volume"] is None else int(r["Volume"])
        cleaned.append((symbols[r["ticker"]], r["ts"].date(), *px, vol))
    stored = {}
    for row in cleaned:
        if row[1] <= cutoff and (row[0], row[1]) not in stored:
            stored[(row[0], row[1])] = row
    marks = {}
    for (s, d) in stored:
        marks[s] = max(marks.get(s, d), d)
    final = dict(stored)
    for row in cleaned:
        s, d = row[0], row[1]
        if s in marks and marks[s] < d <= end and (s, d) not in final:
            final[(s, d)] = row
    return list(final.values())


def roc_dates(root):
    out = {}
    for f in rows(root, "revenue_files"):
        for _, cells in csv_lines(f["body"]):
            if not cells:
                continue
            raw = clean(cells[0], True)
            d = None
            if re.fullmatch(r"[0-9]{7}", raw):
                try:
                    d = dt.date(int(raw[:3]) + 1911, int(raw[3:5]), int(raw[5:7]))
                except ValueError:
                    d = None
            out[raw] = (raw, d, None if d is None else f"{d.year - 1911}/{d.month:02d}/{d.day:02d}")
    return list(out.values())


def new_stocks(root, as_of=dt.date(2026, 5, 15)):
    listed = {r["stock_code"] for r in rows(root, "listed_stocks")}
    first = {}
    for r in valid_quotes(root):
        if r["stock_code"] in listed:
            continue
        if r["stock_code"] not in first or r["order"] < first[r["stock_code"]]["order"]:
            first[r["stock_code"]] = r
    return [(c, r["name"], "TSE" if r["feed"] == "TSE_ALL" else "TPEX", as_of) for c, r in first.items()]
