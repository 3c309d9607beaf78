"""Per-stock financial statement payloads -> quarterly revenue, margins and EPS.

A body is JSON ``{status, msg, data: [{date, stock_id, type, value, origin_name}]}``;
only status 200 carries items.  Items are pivoted per (stock, statement date)
over six types; the four margins are ``round(item / revenue * 100, 2)`` half
away from zero and NULL when either side is NULL or zero (a zero profit is
treated as missing, as the source does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import ratio_round

STATEMENT_BODY = "status int, data array<struct<date: string, type: string, value: decimal(30,6)>>"
# Statement item types kept, in pivot order.
ITEM_TYPES = ["Revenue", "GrossProfit", "OperatingIncome", "PreTaxIncome", "IncomeAfterTaxes", "EPS"]
# Margin column -> statement item it divides by revenue.
MARGIN_ITEMS = [
    ("gross_margin", "GrossProfit"),
    ("operating_margin", "OperatingIncome"),
    ("pretax_margin", "PreTaxIncome"),
    ("aftertax_margin", "IncomeAfterTaxes"),
]
OK_STATUS = 200


def statement_items(payloads: DataFrame) -> DataFrame:
    """Long rows (request, stock, position, date, type, value) of status-200 payloads."""
    decoded = payloads.select("request_id", "stock_code", "requested_at", F.from_json("body", STATEMENT_BODY).alias("doc"))
    items = F.when(F.col("doc.status") == OK_STATUS, F.col("doc.data"))
    return decoded.select(
        "request_id", "stock_code", "requested_at", F.posexplode(items).alias("pos", "item")
    ).select(
        "request_id", "stock_code", "requested_at", "pos",
        F.to_date(F.col("item.date")).alias("stmt_date"), F.col("item.type").alias("type"),
        F.col("item.value").alias("value"),
    ).where(F.col("type").isin(*ITEM_TYPES) & F.col("stmt_date").isNotNull())


def statement_requests(payloads: DataFrame) -> DataFrame:
    """Each statement request with whether its answer holds any item."""
    decoded = payloads.select("stock_code", F.from_json("body", STATEMENT_BODY).alias("doc"))
    held = (F.col("doc.status") == OK_STATUS) & (F.size("doc.data") > 0)
    return decoded.select("stock_code", F.coalesce(held, F.lit(False)).alias("answered"))


def statement_rows(payloads: DataFrame, revenue_scale: int = 1) -> DataFrame:
    """One quarterly profit row per (stock_code, year, quarter) from statement payloads.

    Within a payload, when two dates fall in one quarter, the date whose first
    item appears later supplies the whole row; across payloads of a stock, the
    later request (requested_at, request_id) replaces the row.
    """
    items = statement_items(payloads)
    # Pivot: a repeated type keeps the later item.
    wide = items.groupBy("request_id", "stock_code", "requested_at", "stmt_date").pivot("type", ITEM_TYPES).agg(
        F.max_by("value", "pos")
    )
    firsts = items.groupBy("request_id", "stmt_date").agg(F.min("pos").alias("first_pos"))
    wide = wide.join(firsts, ["request_id", "stmt_date"])
    revenue = F.col("Revenue")
    margins = [
        F.when((revenue != 0) & (F.col(item) != 0),
               ratio_round(F.col(item), revenue, num_scale=6, den_scale=6, out_scale=2, factor=100)).alias(col)
        for col, item in MARGIN_ITEMS
    ]
    rows = wide.select(
        "request_id", "stock_code", "requested_at", "first_pos",
        F.year("stmt_date").alias("year"),
        F.concat(F.lit("Q"), F.quarter("stmt_date").cast("string")).alias("quarter"),
        (revenue / F.lit(revenue_scale)).cast("decimal(20,2)").alias("revenue"),
        *margins,
        F.round(F.col("EPS"), 2).cast("decimal(10,2)").alias("eps"),
    )
    value_cols = ["revenue", *[c for c, _ in MARGIN_ITEMS], "eps"]
    order = F.struct("requested_at", "request_id", "first_pos")
    picked = rows.groupBy("stock_code", "year", "quarter").agg(
        F.max_by(F.struct(*value_cols), order).alias("v")
    )
    return picked.select(
        "stock_code", "year", "quarter", F.lit(None).cast("string").alias("stock_name"), "v.*"
    )


def statement_load_summary(payloads: DataFrame, rows: DataFrame) -> DataFrame:
    """One-row report: rows written and requested stocks that produced no row."""
    none = F.lit(None).cast("bigint")
    no_data = payloads.select("stock_code").distinct().join(rows.select("stock_code").distinct(), "stock_code", "left_anti")
    written = rows.agg(F.count(F.lit(1)).alias("rows_written"), none.alias("stocks_without_data"))
    missing = no_data.agg(none.alias("rows_written"), F.count(F.lit(1)).alias("stocks_without_data"))
    return written.unionByName(missing).agg(
        F.max("rows_written").alias("rows_written"), F.max("stocks_without_data").alias("stocks_without_data")
    )
