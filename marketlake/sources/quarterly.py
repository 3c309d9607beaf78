"""Quarterly margin and EPS CSV files, bound by header names.

Margins files give the company name, revenue in millions (thousands
separators removed, not rescaled) and four margins; EPS files give basic EPS.
The key is (four-digit code, ROC year + 1911, 'Q' + quarter digit).  A row
whose year is not an integer is rejected on its own; it does not stop the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.cells import INTEGER_PATTERN, clean_cell, is_stock_code, parse_decimal
from marketlake.functions.csvtext import body_lines, split_cells
from marketlake.functions.roc import ROC_OFFSET
from marketlake.sources.quotes import latest_per_key

# Header names of the columns read (as published in the filings).
H_YEAR = "年度"  # ROC year
H_QUARTER = "季別"  # quarter digit
H_CODE = "公司代號"  # company code
H_NAME = "公司名稱"  # company name
H_REVENUE_MILLIONS = "營業收入(百萬元)"  # revenue, millions
H_REVENUE = "營業收入"  # revenue (EPS file)
H_EPS = "基本每股盈餘(元)"  # basic EPS
# The four margin columns, in header order: gross, operating, pre-tax, after-tax.
MARGIN_HEADERS = [
    ("gross_margin", "毛利率(%)(營業毛利)/(營業收入)"),
    ("operating_margin", "營業利益率(%)(營業利益)/(營業收入)"),
    ("pretax_margin", "稅前純益率(%)(稅前純益)/(營業收入)"),
    ("aftertax_margin", "稅後純益率(%)(稅後純益)/(營業收入)"),
]
QUARTERLY_COLUMNS = [
    "stock_code", "year", "quarter", "stock_name", "revenue", "gross_margin", "operating_margin",
    "pretax_margin", "aftertax_margin", "eps",
]
FILE_ORDER = ("landed_at", "file_id", "line_no")


def quarterly_lines(files: DataFrame) -> DataFrame:
    """Data lines of each file with the file's cleaned header names beside the cells."""
    lines = body_lines(F.col("body"))
    header = F.transform(split_cells(F.get(lines, 0)), lambda c: clean_cell(c, strip_quotes=True))
    exploded = files.select(
        "file_id", "kind", "landed_at", header.alias("header"), F.posexplode(lines).alias("line_no", "line")
    )
    return exploded.where((F.col("line_no") > 0) & (F.length("line") > 0)).select(
        "file_id", "kind", "landed_at", "line_no", "header", split_cells(F.col("line")).alias("cells")
    )


def _named(name: str):
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return clean_cell(F.when(pos > 0, F.get(F.col("cells"), pos - 1)), strip_quotes=True)


def validate_quarterly(lines: DataFrame) -> DataFrame:
    """Typed rows of both kinds with a reject ``reason`` (bad_code, bad_year, bad_number) or NULL.

    Each named cell is looked up and cleaned once into its own column, then parsed.
    """
    named = {"code": H_CODE, "year": H_YEAR, "quarter": H_QUARTER, "name": H_NAME,
             "revenue_m": H_REVENUE_MILLIONS, "revenue_abs": H_REVENUE, "eps": H_EPS,
             **{col: h for col, h in MARGIN_HEADERS}}
    cleaned = lines.select(
        "file_id", "kind", "landed_at", "line_no", *[_named(h).alias(f"c_{k}") for k, h in named.items()]
    )
    revenue_m, revenue_m_bad = parse_decimal(F.col("c_revenue_m"), "decimal(20,2)")
    margins = {col: parse_decimal(F.col(f"c_{col}"), "decimal(10,2)", strip_commas=False) for col, _ in MARGIN_HEADERS}
    eps, eps_bad = parse_decimal(F.col("c_eps"), "decimal(10,2)", strip_commas=False)
    _, revenue_abs_bad = parse_decimal(F.col("c_revenue_abs"), "decimal(20,2)")
    margins_bad = revenue_m_bad
    for _, b in margins.values():
        margins_bad = margins_bad | b
    bad = F.when(F.col("kind") == "margins", margins_bad).otherwise(eps_bad | revenue_abs_bad)
    reason = (
        F.when(~is_stock_code(F.col("c_code")), "bad_code")
        .when(~F.coalesce(F.col("c_year").rlike(INTEGER_PATTERN), F.lit(False)), "bad_year")
        .when(bad, "bad_number")
    )
    return cleaned.select(
        "file_id", "kind", "landed_at", "line_no",
        F.col("c_code").alias("stock_code"),
        (F.col("c_year").try_cast("int") + ROC_OFFSET).alias("year"),
        F.concat(F.lit("Q"), F.col("c_quarter")).alias("quarter"),
        F.col("c_name").alias("stock_name"),
        revenue_m.alias("revenue"),
        *[v.alias(c) for c, (v, _) in margins.items()],
        eps.alias("eps"),
        reason.alias("reason"),
    )


def valid_margin_rows(files: DataFrame) -> DataFrame:
    return validate_quarterly(quarterly_lines(files.where(F.col("kind") == "margins"))).where(F.col("reason").isNull())


def quarterly_rejects(files: DataFrame) -> DataFrame:
    return validate_quarterly(quarterly_lines(files)).where(F.col("reason").isNotNull()).select(
        "file_id", "kind", "line_no", "stock_code", "reason"
    )


def quarterly_filings(files: DataFrame) -> DataFrame:
    """Margins rows left-joined to EPS on (code, year, quarter); EPS-only keys vanish."""
    rows = validate_quarterly(quarterly_lines(files)).where(F.col("reason").isNull())
    key = ["stock_code", "year", "quarter"]
    margins = latest_per_key(
        rows.where(F.col("kind") == "margins"), key,
        ["stock_name", "revenue", *[c for c, _ in MARGIN_HEADERS]], FILE_ORDER,
    )
    eps = latest_per_key(rows.where(F.col("kind") == "eps"), key, ["eps"], FILE_ORDER)
    return margins.select(*key, "stock_name", "revenue", *[c for c, _ in MARGIN_HEADERS]).join(
        eps.select(*key, "eps"), key, "left"
    ).select(*QUARTERLY_COLUMNS)


def _quarter_index(year, quarter):
    return year * 4 + F.substring(quarter, 2, 1).try_cast("int") - 1


def margin_trend(quarterly: DataFrame) -> DataFrame:
    """Quarter-over-quarter change of gross and after-tax margin per stock.

    The previous quarter is found by an equi-join on (stock, quarter index - 1),
    so a missing quarter gives NULL rather than an older quarter.
    """
    q = quarterly.withColumn("qi", _quarter_index(F.col("year"), F.col("quarter")))
    prev = q.select(
        "stock_code", (F.col("qi") + 1).alias("qi"),
        F.col("gross_margin").alias("prev_gross"), F.col("aftertax_margin").alias("prev_aftertax"),
    )
    j = q.join(prev, ["stock_code", "qi"], "left")
    return j.select(
        "stock_code", "year", "quarter", "gross_margin",
        (F.col("gross_margin") - F.col("prev_gross")).cast("decimal(10,2)").alias("gross_change"),
        "aftertax_margin",
        (F.col("aftertax_margin") - F.col("prev_aftertax")).cast("decimal(10,2)").alias("aftertax_change"),
    )


def eps_trailing_four(quarterly: DataFrame) -> DataFrame:
    """Trailing four-quarter EPS where the stock has the three preceding calendar quarters.

    A ``rangeBetween(-3, 0)`` frame over the quarter index counts exactly the
    four calendar quarters ending at the row.
    """
    q = quarterly.where(F.col("eps").isNotNull()).withColumn("qi", _quarter_index(F.col("year"), F.col("quarter")))
    frame = Window.partitionBy("stock_code").orderBy("qi").rangeBetween(-3, 0)
    return q.select(
        "stock_code", "year", "quarter",
        F.count("eps").over(frame).alias("n"), F.sum("eps").over(frame).alias("s"),
    ).where(F.col("n") == 4).select("stock_code", "year", "quarter", F.col("s").cast("decimal(12,2)").alias("eps_ttm"))


def quarterly_with_latest_price(quarterly: DataFrame, latest_bars: DataFrame) -> DataFrame:
    """Every stock-quarter with the stock's overall latest close and its date."""
    lp = latest_bars.select("stock_code", F.col("close").alias("latest_price"), F.col("trade_date").alias("price_date"))
    return quarterly.join(lp, "stock_code", "left").select(
        "stock_code", "stock_name", "year", "quarter", F.col("revenue").alias("quarter_revenue"),
        "aftertax_margin", "gross_margin", "latest_price", "price_date",
    )
