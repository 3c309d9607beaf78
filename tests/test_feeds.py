"""Feed parsing on small payloads built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.functions.roc import date_to_roc_text, roc_compact_to_date
from marketlake.sources import quarterly, quotes, statements
from marketlake.tables import schema_of

DAY = dt.date(2026, 4, 1)
LANDED = dt.datetime(2026, 4, 1, 15, 0)


def tse_row(code, volume="1,000", open_="10.00", high="11.00", low="9.00", close="10.50", name="Name"):
    return [code, name, volume, "1", "1", open_, high, low, close]


def tse_body(rows, stat="OK", tables=9):
    t = [{"data": [["x"]]} for _ in range(tables)]
    if tables > 8:
        t[8] = {"data": rows}
    return json.dumps({"stat": stat, "tables": t})


def payloads(spark, rows):
    return spark.createDataFrame(rows, schema_of("daily_payloads"))


def test_tse_codes_and_cells(spark):
    body = tse_body([
        tse_row("2330"), tse_row("0050"), tse_row("00878"), tse_row("AAPL"),
        tse_row("1101", open_="-"), tse_row("1102", open_="--"), tse_row("1103", volume="0"),
        tse_row("1104", close="1,005.00"), tse_row(" 1105 "), ["1106", "short"],
        tse_row("1107", volume="1,000.0"), tse_row("1108", volume="1,000.5"),
    ])
    df = payloads(spark, [(1, "TSE_ALL", DAY, LANDED, body)])
    valid = {r.stock_code: r for r in quotes.valid_quotes(df).collect()}
    assert set(valid) == {"2330", "0050", "1101", "1104", "1105", "1107"}
    assert valid["1101"].open is None
    assert valid["1107"].volume == 1000
    assert valid["1104"].close == Decimal("1005.00")
    rejects = {r.raw_code: r.reason for r in quotes.quote_rejects(df).collect()}
    assert rejects == {"00878": "bad_code", "AAPL": "bad_code", "1102": "bad_number", "1103": "no_volume",
                       "1106": "short_row", "1108": "bad_number"}


def test_unusable_bodies_give_no_rows(spark):
    df = payloads(spark, [
        (1, "TSE_ALL", DAY, LANDED, json.dumps({"stat": "no data"})),
        (2, "TSE_ALL", DAY, LANDED, tse_body([tse_row("2330")], tables=5)),
        (3, "TPEX_ALL", DAY, LANDED, "<html><body>maintenance</body></html>"),
    ])
    assert quotes.valid_quotes(df).count() == 0
    summary = quotes.landing_summary(df).collect()
    assert sum(r.usable_landings for r in summary) == 0


def test_last_landing_wins_including_nulls(spark):
    first = tse_body([tse_row("2330", open_="10.00", close="10.00")])
    later = tse_body([tse_row("2330", open_="-", close="12.00")])
    df = payloads(spark, [
        (2, "TSE_ALL", DAY, dt.datetime(2026, 4, 2, 9, 0), later),
        (1, "TSE_ALL", DAY, LANDED, first),
    ])
    bar = quotes.quote_batch(df).collect()
    assert len(bar) == 1 and bar[0].close == Decimal("12.00") and bar[0].open is None


def test_tpex_positions(spark):
    row = ["1234", "Name", "20.50", "+0.5", "20.00", "21.00", "19.00", "3,000"]
    df = payloads(spark, [(1, "TPEX_ALL", DAY, LANDED, json.dumps({"aaData": [row, row[:7]]}))])
    valid = quotes.valid_quotes(df).collect()
    assert len(valid) == 1
    r = valid[0]
    assert (r.close, r.open, r.high, r.low, r.volume) == (
        Decimal("20.50"), Decimal("20.00"), Decimal("21.00"), Decimal("19.00"), 3000
    )


def test_institutional_flows(spark):
    cells = ["2330", "n"] + ["0"] * 17
    cells[4], cells[10], cells[16], cells[18] = "1,000", "-", "-200", "900"
    bad = list(cells)
    bad[10] = "x"
    body = json.dumps({"stat": "OK", "data": [cells, ["1234"] * 5, ["2331"] + bad[1:]]})
    df = payloads(spark, [(1, "INST_ALL", DAY, LANDED, body)])
    rows = quotes.flow_batch(df).collect()
    assert [(r.stock_code, r.foreign_buy, r.trust_buy, r.dealer_buy, r.total) for r in rows] == [
        ("2330", 1000, 0, -200, 900)
    ]


def revenue_body(lines, crlf=False):
    header = "出表日期,資料年月,公司代號,公司名稱,產業別,a,b,c,d,e,f,g,h,備註"
    nl = "\r\n" if crlf else "\n"
    return "﻿" + nl.join([header] + lines) + nl


def rev_line(code="1101", yoy="5.00", revenue="1,000", note=""):
    cells = ["1150415", "11503", code, "Name", "Cement", revenue, "900", "800", "1.0", yoy, "3,000", "2,500", "2.0", note]
    return ",".join(f'"{c}"' for c in cells)


def test_roc_dates(spark):
    df = spark.createDataFrame([("1150415",), ("1130229",), ("1120229",), ("11504",)], "raw string")
    out = {r.raw: (r.d, r.t) for r in df.select("raw", roc_compact_to_date(F.col("raw")).alias("d"),
                                                 date_to_roc_text(roc_compact_to_date(F.col("raw"))).alias("t")).collect()}
    assert out["1150415"] == (dt.date(2026, 4, 15), "115/04/15")
    assert out["1130229"] == (dt.date(2024, 2, 29), "113/02/29")
    assert out["1120229"] == (None, None)
    assert out["11504"] == (None, None)


def quarterly_body(header, rows):
    def line(cells):
        return ",".join(f'"{c}"' for c in cells)
    return "﻿" + "\n".join([line(header)] + [line(r) for r in rows]) + "\n"


def test_quarterly_join_and_bad_year(spark):
    m_header = ["出表日期", "年度", "季別", "公司代號", "公司名稱", "營業收入(百萬元)"] + [h for _, h in quarterly.MARGIN_HEADERS]
    e_header = ["出表日期", "年度", "季別", "公司代號", "公司名稱", "營業收入", "基本每股盈餘(元)"]
    margins = quarterly_body(m_header, [
        ["1150515", "114", "1", "1101", "A", "1,234.50", "20.00", "10.00", "9.00", "8.00"],
        ["1150515", "abc", "1", "1102", "B", "1", "1", "1", "1", "1"],
        ["1150516", "114", "1", "1101", "A2", "2,000.00", "-", "10.00", "9.00", "8.00"],
    ])
    eps = quarterly_body(e_header, [
        ["1150515", "114", "1", "1101", "A", "1,000", "1.25"],
        ["1150515", "114", "1", "1103", "C", "1,000", "2.00"],
    ])
    files = spark.createDataFrame(
        [(1, "margins", 2025, "Q1", LANDED, margins), (2, "eps", 2025, "Q1", LANDED, eps)], schema_of("quarterly_files")
    )
    rows = quarterly.quarterly_filings(files).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.stock_code, r.year, r.quarter, r.stock_name) == ("1101", 2025, "Q1", "A2")
    assert r.revenue == Decimal("2000.00") and r.gross_margin is None and r.eps == Decimal("1.25")
    assert {x.reason for x in quarterly.quarterly_rejects(files).collect()} == {"bad_year"}


def test_statement_margins(spark):
    def item(date, typ, value):
        return {"date": date, "stock_id": "2330", "type": typ, "value": value, "origin_name": "x"}

    body = json.dumps({"status": 200, "msg": "ok", "data": [
        item("2025-03-31", "Revenue", 200.0), item("2025-03-31", "GrossProfit", 50.0),
        item("2025-03-31", "OperatingIncome", 0.0), item("2025-03-31", "EPS", 1.005),
        item("2025-03-31", "CostOfGoodsSold", 150.0),
    ]})
    empty = json.dumps({"status": 402, "msg": "no data", "data": []})
    df = spark.createDataFrame(
        [(1, "2330", DAY, DAY, LANDED, body), (2, "2331", DAY, DAY, LANDED, empty)], schema_of("statement_payloads")
    )
    rows = statements.statement_rows(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.year, r.quarter, r.revenue) == (2025, "Q1", Decimal("200.00"))
    assert r.gross_margin == Decimal("25.00") and r.operating_margin is None and r.eps == Decimal("1.01")
    summary = statements.statement_load_summary(df, statements.statement_rows(df)).collect()[0]
    assert (summary.rows_written, summary.stocks_without_data) == (1, 1)
