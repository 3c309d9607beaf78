"""Listed (TSE_ALL) and OTC (TPEX_ALL) daily quote payloads, and institutional flows (INST_ALL).

Body layouts (0-based cell positions):

* TSE_ALL: JSON ``{stat, tables}``; usable when ``stat = 'OK'`` and there are
  at least 9 tables; quote rows are ``tables[8].data`` with at least 9 cells:
  0 code, 1 name, 2 volume, 5 open, 6 high, 7 low, 8 close.
* TPEX_ALL: JSON with ``aaData``; rows need 8 cells: 0 code, 1 name, 2 close,
  4 open, 5 high, 6 low, 7 volume.  A maintenance page (HTML) is unusable.
* INST_ALL: JSON ``{stat, data}``; usable when ``stat = 'OK'``; rows need 19
  cells: 0 code, 4 foreign, 10 trust, 16 dealer, 18 total (signed net flows).

The trade date is the payload's requested day, not a field of the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.cells import clean_cell, is_stock_code, parse_decimal, parse_long

TSE_FEED, TPEX_FEED, INST_FEED = "TSE_ALL", "TPEX_ALL", "INST_ALL"
QUOTE_FEEDS = (TSE_FEED, TPEX_FEED)

TSE_BODY = "stat string, tables array<struct<data: array<array<string>>>>"
TPEX_BODY = "aaData array<array<string>>"
INST_BODY = "stat string, data array<array<string>>"

TSE_TABLE_INDEX = 8
# Cell positions per feed: code, name, volume, open, high, low, close.
TSE_CELLS = {"code": 0, "name": 1, "volume": 2, "open": 5, "high": 6, "low": 7, "close": 8}
TPEX_CELLS = {"code": 0, "name": 1, "close": 2, "open": 4, "high": 5, "low": 6, "volume": 7}
TSE_MIN_CELLS, TPEX_MIN_CELLS = 9, 8
# Institutional flow cells: code and the four signed net flows.
INST_CELLS = {"code": 0, "foreign_buy": 4, "trust_buy": 10, "dealer_buy": 16, "total": 18}
INST_MIN_CELLS = 19

ORDER_COLUMNS = ("landed_at", "payload_id", "position")


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Decode each body once with its feed's explicit schema (other feeds' columns stay NULL)."""
    feed = F.col("feed")
    return payloads.select(
        *[c for c in payloads.columns if c != "body"],
        F.when(feed == TSE_FEED, F.from_json("body", TSE_BODY)).alias("tse"),
        F.when(feed == TPEX_FEED, F.from_json("body", TPEX_BODY)).alias("tpex"),
        F.when(feed == INST_FEED, F.from_json("body", INST_BODY)).alias("inst"),
    )


def _tse_usable() -> Column:
    tse = F.col("tse")
    return (tse.stat == "OK") & (F.size(tse.tables) >= TSE_TABLE_INDEX + 1)


def usable_body() -> Column:
    """Whether a decoded body can be read at all (before any row checks); needs ``parse_bodies``."""
    feed = F.col("feed")
    return (
        F.when(feed == TSE_FEED, _tse_usable())
        .when(feed == TPEX_FEED, F.col("tpex.aaData").isNotNull())
        .when(feed == INST_FEED, F.col("inst.stat") == "OK")
    )


def quote_rows(payloads: DataFrame) -> DataFrame:
    """Every quote row of every usable quote body, with its position and raw cells."""
    p = parse_bodies(payloads.where(F.col("feed").isin(*QUOTE_FEEDS)))
    rows = F.when(
        (F.col("feed") == TSE_FEED) & _tse_usable(), F.get(F.col("tse.tables"), TSE_TABLE_INDEX).data
    ).when(F.col("feed") == TPEX_FEED, F.col("tpex.aaData"))
    return p.select(
        "payload_id", "feed", "trade_date", "landed_at", F.posexplode(rows).alias("position", "cells")
    )


def _cell(feed_col: Column, name: str) -> Column:
    return F.when(feed_col == TSE_FEED, F.get(F.col("cells"), TSE_CELLS[name])).otherwise(
        F.get(F.col("cells"), TPEX_CELLS[name])
    )


QUOTE_FIELDS = ("code", "name", "volume", "open", "high", "low", "close")


def validate_quotes(rows: DataFrame) -> DataFrame:
    """Typed quote rows with ``reason`` = the first rule that drops the row (NULL when kept).

    Reasons in order: short_row, bad_code, bad_number, no_close, no_volume.
    Each cell is cleaned once into its own column and parsed from there.
    """
    feed = F.col("feed")
    cleaned = rows.select(
        "payload_id", "feed", "trade_date", "landed_at", "position",
        F.size("cells").alias("n_cells"),
        F.get(F.col("cells"), 0).alias("raw_code"),
        *[clean_cell(_cell(feed, f)).alias(f"c_{f}") for f in QUOTE_FIELDS],
    )
    min_cells = F.when(feed == TSE_FEED, TSE_MIN_CELLS).otherwise(TPEX_MIN_CELLS)
    prices = {p: parse_decimal(F.col(f"c_{p}"), "decimal(10,2)") for p in ("open", "high", "low", "close")}
    volume, volume_bad = parse_long(F.col("c_volume"), missing_as_zero=True)
    any_bad = volume_bad
    for _, bad in prices.values():
        any_bad = any_bad | bad
    close = prices["close"][0]
    reason = (
        F.when(F.col("n_cells") < min_cells, "short_row")
        .when(~is_stock_code(F.col("c_code")), "bad_code")
        .when(any_bad, "bad_number")
        .when(close.isNull() | (close == 0), "no_close")
        .when(volume <= 0, "no_volume")
    )
    return cleaned.select(
        "payload_id", "feed", "trade_date", "landed_at", "position", "raw_code",
        F.col("c_code").alias("stock_code"),
        F.col("c_name").alias("stock_name"),
        *[prices[p][0].alias(p) for p in ("open", "high", "low", "close")],
        volume.alias("volume"),
        reason.alias("reason"),
    )


def valid_quotes(payloads: DataFrame) -> DataFrame:
    """Quote rows that pass validation; they carry their arrival order."""
    return validate_quotes(quote_rows(payloads)).where(F.col("reason").isNull()).drop("reason", "raw_code")


def quote_rejects(payloads: DataFrame) -> DataFrame:
    """Every quote row the load drops, with the first reason that drops it."""
    return validate_quotes(quote_rows(payloads)).where(F.col("reason").isNotNull()).select(
        "payload_id", F.col("position").cast("int").alias("position"), "feed", "trade_date", "raw_code", "reason"
    )


def latest_per_key(rows: DataFrame, keys: list[str], value_cols: list[str], order_cols=ORDER_COLUMNS) -> DataFrame:
    """One row per key: the values of the last row by ``order_cols`` (NULLs included).

    ``max_by`` over a struct is a partial aggregate, so a hot key is combined
    map-side and never gathered into one task.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    vals = F.struct(*[F.col(c) for c in value_cols], *[F.col(c).alias(f"__ord_{c}") for c in order_cols])
    return rows.groupBy(*keys).agg(F.max_by(vals, order).alias("v")).select(*keys, "v.*")


def quote_batch(payloads: DataFrame) -> DataFrame:
    """Day bars from landed quote payloads, one per (stock_code, trade_date), last landing wins."""
    return latest_per_key(
        valid_quotes(payloads), ["stock_code", "trade_date"], ["open", "high", "low", "close", "volume"]
    )


def inst_rows(payloads: DataFrame) -> DataFrame:
    """Flow rows of usable INST_ALL bodies with typed values and a reject reason."""
    p = parse_bodies(payloads.where(F.col("feed") == INST_FEED))
    rows = F.when(F.col("inst.stat") == "OK", F.col("inst.data"))
    exploded = p.select("payload_id", "feed", "trade_date", "landed_at", F.posexplode(rows).alias("position", "cells"))
    cleaned = exploded.select(
        "payload_id", "feed", "trade_date", "landed_at", "position", F.size("cells").alias("n_cells"),
        *[clean_cell(F.get(F.col("cells"), pos)).alias(f"c_{name}") for name, pos in INST_CELLS.items()],
    )
    parsed = {
        name: parse_long(F.col(f"c_{name}"), missing_as_zero=True) for name in INST_CELLS if name != "code"
    }
    any_bad = F.lit(False)
    for _, bad in parsed.values():
        any_bad = any_bad | bad
    reason = (
        F.when(F.col("n_cells") < INST_MIN_CELLS, "short_row")
        .when(~is_stock_code(F.col("c_code")), "bad_code")
        .when(any_bad, "bad_number")
    )
    return cleaned.select(
        "payload_id", "feed", "trade_date", "landed_at", "position",
        F.col("c_code").alias("stock_code"), *[v.alias(n) for n, (v, _) in parsed.items()], reason.alias("reason"),
    )


FLOW_COLUMNS = ["foreign_buy", "trust_buy", "dealer_buy", "total"]


def flow_batch(payloads: DataFrame) -> DataFrame:
    """Net institutional flows per (stock_code, trade_date); the last landed row supplies all four."""
    valid = inst_rows(payloads).where(F.col("reason").isNull())
    return latest_per_key(valid, ["stock_code", "trade_date"], FLOW_COLUMNS).drop(
        *[f"__ord_{c}" for c in ORDER_COLUMNS]
    )


def landing_summary(payloads: DataFrame) -> DataFrame:
    """Per (feed, trade_date): landings, usable landings, first and last landing, lateness."""
    usable = F.coalesce(usable_body(), F.lit(False))
    return parse_bodies(payloads).groupBy("feed", "trade_date").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_if(usable).alias("usable_landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).withColumn("late", F.to_date("last_landed_at") > F.col("trade_date"))


def payload_valid_counts(payloads: DataFrame, parsed: DataFrame | None = None, flows: DataFrame | None = None) -> DataFrame:
    """Valid row count per payload (0 for an unusable body), before any merging.

    ``parsed`` and ``flows`` hold the validated quote and flow rows if they are already written.
    """
    rows = [validate_quotes(quote_rows(payloads)) if parsed is None else parsed, inst_rows(payloads) if flows is None else flows]
    q, i = (r.where(F.col("reason").isNull()).groupBy("payload_id").agg(F.count(F.lit(1)).alias("n")) for r in rows)
    return payloads.select("payload_id", "feed", "trade_date").join(q.unionByName(i), "payload_id", "left").select(
        "payload_id", "feed", "trade_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("records")
    )


LANDING_SUMMARY_SQL = """
SELECT feed, trade_date, count(*) AS landings,
  count(*) FILTER (WHERE CASE
    WHEN feed = 'TSE_ALL' THEN try(json_extract_string(body, '$.stat')) = 'OK'
                               AND coalesce(try(json_array_length(body, '$.tables')), 0) >= 9
    WHEN feed = 'TPEX_ALL' THEN try(json_type(body, '$.aaData')) = 'ARRAY'
    WHEN feed = 'INST_ALL' THEN try(json_extract_string(body, '$.stat')) = 'OK'
  END) AS usable_landings,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  CAST(max(landed_at) AS DATE) > trade_date AS late
FROM daily_payloads GROUP BY feed, trade_date
"""
