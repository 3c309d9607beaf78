"""Audits of stored tables and the load log.

The declared keys, required columns, length limits and ranking checks of the
warehouse are not enforced by Parquet, so they are re-expressed as counting
queries: one grouped pass per table gives every per-row rule at once, and a
``groupBy(key).count()`` gives duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTE_LOG_TABLE = "daily_kline"  # load-log table name for quote feeds
FLOW_LOG_TABLE = "institutional_investors"  # load-log table name for flow feeds


def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key."""
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations"))


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.select(
        F.lit(table).alias("table_name"), F.expr(f"stack({len(rules)}, {stack}) as (rule, violations)")
    )


def constraint_violations(stocks: DataFrame, bars: DataFrame, sectors: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Violations per (table, rule) for the warehouse's declared constraints, zeros included."""
    L = F.length
    parts = [
        _duplicates(stocks, ["stock_code"]).select(F.lit("listed_stocks").alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations"),
        _row_rules(stocks, "listed_stocks", [
            ("null_stock_name", F.col("stock_name").isNull()),
            ("long_stock_code", L("stock_code") > 20),
            ("long_stock_name", L("stock_name") > 100),
            ("long_industry", L("industry") > 100),
        ]),
        _duplicates(bars, ["stock_code", "trade_date"]).select(F.lit("price_bars").alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations"),
        _row_rules(bars, "price_bars", [
            ("null_stock_code", F.col("stock_code").isNull()),
            ("null_trade_date", F.col("trade_date").isNull()),
        ]),
        _duplicates(sectors, ["code"]).select(F.lit("sector_codes").alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations"),
        _row_rules(sectors, "sector_codes", [("null_name", F.col("name").isNull())]),
        _row_rules(fetch_log, "fetch_log", [
            ("null_table_name", F.col("table_name").isNull()),
            ("long_table_name", L("table_name") > 50),
            ("long_status", L("status") > 20),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


def fetch_status(fetch_log: DataFrame) -> DataFrame:
    """Projection of the load log for status display (every row, repeats included)."""
    return fetch_log.select("stock_code", "start_date", "end_date", "status", "records_fetched", "updated_at")


def load_log_rows(valid_counts: DataFrame, load_time, *more) -> DataFrame:
    """One load-log row per processed payload (from ``payload_valid_counts``), with ``more`` columns behind."""
    table = F.when(F.col("feed") == "INST_ALL", F.lit(FLOW_LOG_TABLE)).otherwise(F.lit(QUOTE_LOG_TABLE))
    return valid_counts.select(
        table.alias("table_name"),
        F.col("feed").alias("stock_code"),
        F.col("trade_date").alias("start_date"),
        F.col("trade_date").alias("end_date"),
        F.when(F.col("records") > 0, "ok").otherwise("fail").alias("status"),
        F.col("records").alias("records_fetched"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(load_time).cast("timestamp_ntz").alias("updated_at"),
        *more,
    )


def job_log_rows(spark, steps, load_time, start_date=None, end_date=None) -> DataFrame:
    """One load-log row per job step: (table_name, status, error_message) with no feed tag.

    ``steps`` is the short list of steps a job ran (a handful of rows).
    """
    from marketlake.tables import schema_of

    rows = [(name, None, start_date, end_date, status, 0, error, load_time) for name, status, error in steps]
    return spark.createDataFrame(rows, schema_of("fetch_log"))


PROFIT_FIGURES = ["revenue", "gross_margin", "operating_margin", "pretax_margin", "aftertax_margin", "eps"]


def quarterly_profit_gaps(bars: DataFrame, profit: DataFrame, requests: DataFrame, first=(2023, "Q1"), last=(2025, "Q4")) -> DataFrame:
    """The quarters in which a stock traded but some of its profit figures are missing.

    ``profit`` is the consolidated quarterly table; ``requests`` has ``stock_code`` and ``answered`` for
    each statement request.  Turnover and past requests help to decide what to request next.
    """
    quarter = F.concat(F.lit("Q"), F.quarter("trade_date"))
    traded = bars.groupBy("stock_code", F.year("trade_date").alias("year"), quarter.alias("quarter")).agg(
        F.coalesce(F.sum(F.col("close") * F.col("volume")), F.lit(0)).cast("decimal(38,2)").alias("turnover")
    )
    at = F.struct("year", "quarter")
    traded = traded.where(at.between(*[F.struct(F.lit(y).alias("year"), F.lit(q).alias("quarter")) for y, q in (first, last)]))
    missing = sum((F.col(c).isNull().cast("int") for c in PROFIT_FIGURES), F.lit(0))
    asked = requests.groupBy("stock_code").agg(F.count("*").alias("requests"), F.count_if("answered").alias("answered"))
    found = traded.join(profit, ["stock_code", "year", "quarter"], "left").withColumn("missing", missing).where("missing > 0")
    return found.join(asked, "stock_code", "left").select(
        "stock_code", "year", "quarter", "missing", "source", F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("answered", F.lit(0)).alias("answered"), "turnover",
    )


RANKING_CATEGORIES = ("gainer", "loser")
RANKING_MAX_RANK = 50


def ranking_violations(ranking: DataFrame) -> DataFrame:
    """Checks of a stored top-50 ranking: duplicate (day, category, rank), rank outside 1-50, unknown category."""
    dup = _duplicates(ranking, ["trade_date", "category", "rank"]).select(
        F.lit("daily_top50").alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations"
    )
    rules = _row_rules(ranking, "daily_top50", [
        ("rank_out_of_range", ~F.col("rank").between(1, RANKING_MAX_RANK)),
        ("unknown_category", ~F.col("category").isin(*RANKING_CATEGORIES)),
        ("null_stock_code", F.col("stock_code").isNull()),
    ])
    return dup.unionByName(rules).select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'listed_stocks' AS table_name, 'duplicate_key' AS rule,
       CAST(coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM listed_stocks GROUP BY stock_code)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'listed_stocks', 'null_stock_name', count(*) FILTER (WHERE stock_name IS NULL) FROM listed_stocks
UNION ALL SELECT 'listed_stocks', 'long_stock_code', count(*) FILTER (WHERE length(stock_code) > 20) FROM listed_stocks
UNION ALL SELECT 'listed_stocks', 'long_stock_name', count(*) FILTER (WHERE length(stock_name) > 100) FROM listed_stocks
UNION ALL SELECT 'listed_stocks', 'long_industry', count(*) FILTER (WHERE length(industry) > 100) FROM listed_stocks
UNION ALL SELECT 'price_bars', 'duplicate_key',
       CAST(coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM price_bars GROUP BY stock_code, trade_date)), 0) AS BIGINT)
UNION ALL SELECT 'price_bars', 'null_stock_code', count(*) FILTER (WHERE stock_code IS NULL) FROM price_bars
UNION ALL SELECT 'price_bars', 'null_trade_date', count(*) FILTER (WHERE trade_date IS NULL) FROM price_bars
UNION ALL SELECT 'sector_codes', 'duplicate_key',
       CAST(coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM sector_codes GROUP BY code)), 0) AS BIGINT)
UNION ALL SELECT 'sector_codes', 'null_name', count(*) FILTER (WHERE name IS NULL) FROM sector_codes
UNION ALL SELECT 'fetch_log', 'null_table_name', count(*) FILTER (WHERE table_name IS NULL) FROM fetch_log
UNION ALL SELECT 'fetch_log', 'long_table_name', count(*) FILTER (WHERE length(table_name) > 50) FROM fetch_log
UNION ALL SELECT 'fetch_log', 'long_status', count(*) FILTER (WHERE length(status) > 20) FROM fetch_log
"""

FETCH_STATUS_SQL = """
SELECT stock_code, start_date, end_date, status, records_fetched, updated_at FROM fetch_log
"""
