"""Stored-table names, their explicit schemas, and Parquet readers.

Every reader takes the warehouse root as an argument; nothing here names a
concrete location.  Tables are read with an explicit schema so that a drifting
file never changes column types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "listed_stocks": (
        "stock_code string, stock_name string, market string, industry string, "
        "list_date date, created_at timestamp_ntz"
    ),
    "sector_codes": "code string, name string, parent_code string, level int",
    "price_bars": (
        "stock_code string, trade_date date, open decimal(10,2), high decimal(10,2), "
        "low decimal(10,2), close decimal(10,2), volume bigint, sector_code string, "
        "created_at timestamp_ntz"
    ),
    "stock_trades": (
        "trade_id bigint, symbol string, traded_at timestamp_ntz, price decimal(10,2), "
        "quantity int, side string"
    ),
    "daily_payloads": (
        "payload_id bigint, feed string, trade_date date, landed_at timestamp_ntz, body string"
    ),
    "revenue_files": (
        "file_id bigint, market string, data_month string, landed_at timestamp_ntz, body string"
    ),
    "quarterly_files": (
        "file_id bigint, kind string, year int, quarter string, landed_at timestamp_ntz, body string"
    ),
    "statement_payloads": (
        "request_id bigint, stock_code string, start_date date, end_date date, "
        "requested_at timestamp_ntz, body string"
    ),
    "index_history": (
        "ticker string, ts timestamp_ntz, Open double, High double, Low double, "
        "Close double, Volume double"
    ),
    "fetch_log": (
        "table_name string, stock_code string, start_date date, end_date date, status string, "
        "records_fetched bigint, error_message string, updated_at timestamp_ntz"
    ),
}

# Schemas of the tables the jobs derive and store.
DERIVED_SCHEMAS: dict[str, str] = {
    # Daily bars with the landed row that set them; none for bars older than the feeds.
    "daily_kline": SCHEMAS["price_bars"] + ", landed_at timestamp_ntz, payload_id bigint, position int",
    "institutional_investors": (
        "stock_code string, trade_date date, foreign_buy bigint, trust_buy bigint, "
        "dealer_buy bigint, total bigint"
    ),
    "sector_kline": (
        "sector_code string, trade_date date, open_price decimal(10,2), high_price decimal(10,2), "
        "low_price decimal(10,2), close_price decimal(10,2), volume bigint, change_pct decimal(10,2), "
        "amount decimal(20,2), trades bigint"
    ),
    "daily_top50": (
        "trade_date date, category string, rank int, stock_code string, name string, "
        "change_percent decimal(10,2), change_amount decimal(10,2), close_price decimal(10,2), "
        "volume bigint"
    ),
    "monthly_revenue": (
        "stock_code string, year_month string, stock_name string, industry string, "
        "revenue decimal(20,2), revenue_last_month decimal(20,2), revenue_mom decimal(10,2), "
        "revenue_yoy decimal(10,2), revenue_ytd decimal(20,2), revenue_ytd_yoy decimal(10,2)"
    ),
    "quarterly_profit": (
        "stock_code string, year int, quarter string, stock_name string, revenue decimal(20,2), "
        "gross_margin decimal(10,2), operating_margin decimal(10,2), pretax_margin decimal(10,2), "
        "aftertax_margin decimal(10,2), eps decimal(10,2), source string"
    ),
    "us_index_kline": (
        "symbol string, trade_date date, open decimal(10,2), high decimal(10,2), "
        "low decimal(10,2), close decimal(10,2), volume bigint"
    ),
    "industry": "code string, name string, updated_at timestamp_ntz",
}


def schema_of(name: str) -> StructType:
    ddl = SCHEMAS.get(name) or DERIVED_SCHEMAS[name]
    return StructType.fromDDL(ddl)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path that a file stream can read whether the table is one file or a folder of part files.

    File streams refuse the plain path of a single file, but not a pattern that matches it.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed or stored table under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))
