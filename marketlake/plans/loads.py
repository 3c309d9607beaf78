"""Load and maintenance jobs that write tables.

Each job reads the landed and stored tables under ``root``, runs its
transform, writes its outputs (result table, quarantine of rejected rows,
load-log rows, small reports) under a run folder, and returns the result as
read back from storage.  Reading back cuts the lineage: the caller's plan
starts at the written files, not at the payload parsing.

Run folders come from :mod:`marketlake.plans.store`; pass ``out`` to choose
one.  Fact tables are written partitioned by month so that a later merge
rewrites only the months a batch touches.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import audits, merge, movers, sectors
from marketlake.operators.prices import _date
from marketlake.plans.kept import KeptLog, KeptTable, new_load
from marketlake.plans.store import append_table, new_run_dir, spread_for_write, write_table
from marketlake.sources import index_bars as idx
from marketlake.sources import quarterly, quotes, revenue, statements
from marketlake.tables import empty_table, read_table, schema_of

log = logging.getLogger(__name__)

DEFAULT_LOAD_TIME = dt.datetime(2026, 5, 15, 0, 0)
BAR_KEYS = ["stock_code", "trade_date"]
BAR_MEASURES = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = BAR_KEYS + BAR_MEASURES + ["sector_code", "created_at"]


def _month(col: str = "trade_date"):
    return F.date_format(F.col(col), "yyyy-MM").alias("month")


def _read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def _merge_table(spark: SparkSession, name: str, batch: DataFrame, keys: list[str], updates: list[str], run: str,
                 table_path: str | None, insert_defaults=None) -> DataFrame:
    """Merge a batch into the table ``name`` and return the table.

    ``table_path`` is where a table is kept from load to load (see :mod:`marketlake.plans.kept`).
    Without it the merge starts empty and writes to the run folder.
    """
    columns, monthly = schema_of(name).names, "trade_date" in schema_of(name).names
    if table_path is None:
        merged = merge.merge_by_key(empty_table(spark, name), batch, keys, updates, insert_defaults)
        write_table(merged.select("*", _month()) if monthly else merged, f"{run}/{name}", ["month"] if monthly else None)
        return _read_back(spark, f"{run}/{name}", columns)
    write_table(batch, f"{run}/{name}_batch")
    table = KeptTable(spark, table_path, name)
    table.merge(spark.read.parquet(f"{run}/{name}_batch"), updates, new_load(), insert_defaults)
    return table.current()


def sector_prefix(code):
    """First two characters of a code, or '00' when it is shorter."""
    return F.when(F.length(code) >= 2, F.substring(code, 1, 2)).otherwise(F.lit("00"))


# ---- daily quotes -------------------------------------------------------

def _quote_merge_parts(target: DataFrame, payloads: DataFrame, load_time, parsed: DataFrame | None):
    valid = (parsed if parsed is not None else quotes.validate_quotes(quotes.quote_rows(payloads))).where(
        F.col("reason").isNull()
    )
    batch = quotes.latest_per_key(valid, BAR_KEYS, BAR_MEASURES).select(*BAR_KEYS, *BAR_MEASURES)
    # Written rows are cheap to read twice: find the touched months first (bounded by the calendar).
    month = F.trunc("trade_date", "month")
    touched = None if parsed is None else [r[0] for r in valid.select(month).distinct().collect() if r[0]]
    return merge.merge_touched_partitions(
        target.select(*BAR_COLUMNS), batch, BAR_KEYS, BAR_MEASURES,
        partition_of=month,
        touched=touched,
        insert_defaults={
            "sector_code": sector_prefix(F.col("stock_code")),
            "created_at": F.lit(load_time).cast("timestamp_ntz"),
        },
    )


def merge_quotes(target: DataFrame, payloads: DataFrame, load_time=DEFAULT_LOAD_TIME,
                 parsed: DataFrame | None = None) -> DataFrame:
    """Merge landed quote payloads into stored bars by (stock_code, trade_date).

    The last valid row by (landed_at, payload_id, position) supplies the five
    measures, NULLs included; matched rows keep sector_code and created_at;
    new rows get the code prefix and ``load_time``.  Only the months the
    payloads touch are joined; the rest of the history passes through.
    """
    merged, untouched = _quote_merge_parts(target, payloads, load_time, parsed)
    return untouched.unionByName(merged)


ARRIVAL = list(quotes.ORDER_COLUMNS)


def with_arrival(bars: DataFrame) -> DataFrame:
    """Stored bars as rows of a kept table: any landed row is newer than they are."""
    kinds = {f.name: f.dataType for f in schema_of("daily_kline")}
    return bars.select(*BAR_COLUMNS, *[F.lit(None).cast(kinds[c]).alias(c) for c in ARRIVAL])


def merge_kept_quotes(table: KeptTable, valid: DataFrame, load: int, load_time, staged: str) -> None:
    """Merge valid quote rows into kept bars.

    Each bar remembers the landed row that set it, and only a row that landed later
    replaces it, so the order in which payloads are loaded does not matter.
    """
    latest = quotes.latest_per_key(valid, BAR_KEYS, BAR_MEASURES)
    write_table(latest.withColumnsRenamed({f"__ord_{c}": c for c in ARRIVAL}), staged)
    stored, landed = (F.struct(*[side(c).alias(c) for c in ARRIVAL]) for side in (merge.target_col, merge.batch_col))
    table.merge(
        table.spark.read.parquet(staged), BAR_MEASURES + ARRIVAL, load,
        {"sector_code": sector_prefix(F.col("stock_code")), "created_at": F.lit(load_time).cast("timestamp_ntz")},
        replace_when=merge.target_col("payload_id").isNull() | (landed > stored), unwatched=ARRIVAL,
    )


def load_daily_quotes(spark: SparkSession, root: str, load_time=DEFAULT_LOAD_TIME, out: str | None = None,
                      table_path: str | None = None) -> DataFrame:
    """Parse landed quote payloads, quarantine rejects, merge into the bars and log each payload.

    Without ``table_path`` the merged table is written whole to the run folder.  With it, the bars are kept
    there from load to load, starting from those below ``root``; a load reads only the months it touches
    and appends only the bars it changes.
    """
    run = out or new_run_dir(spark, "load_daily_quotes")
    payloads = read_table(spark, root, "daily_payloads")
    # Parse once; rejects, the merge and the log all read the written rows.
    write_table(quotes.validate_quotes(quotes.quote_rows(payloads)), f"{run}/parsed_quotes")
    parsed = spark.read.parquet(f"{run}/parsed_quotes")
    write_table(
        parsed.where(F.col("reason").isNotNull()).select(
            "payload_id", "position", "feed", "trade_date", "raw_code", "reason"
        ),
        f"{run}/quote_quarantine",
    )
    append_table(audits.load_log_rows(quotes.payload_valid_counts(payloads.where(F.col("feed").isin(*quotes.QUOTE_FEEDS)), parsed), load_time),
                 f"{run}/fetch_log")
    if table_path is None:
        merged = merge_quotes(read_table(spark, root, "price_bars"), payloads, load_time, parsed=parsed)
        write_table(merged.select(*BAR_COLUMNS, _month()), f"{run}/daily_kline", ["month"])
        return _read_back(spark, f"{run}/daily_kline", BAR_COLUMNS)
    table = KeptTable(spark, table_path, "daily_kline")
    table.start(with_arrival(read_table(spark, root, "price_bars")))
    merge_kept_quotes(table, parsed.where(F.col("reason").isNull()), new_load(), load_time, f"{run}/quote_batch")
    return table.current().select(*BAR_COLUMNS)


def load_audit_log(spark: SparkSession, root: str, load_time=DEFAULT_LOAD_TIME, out: str | None = None,
                   table_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Append one load-log row per landed daily payload; existing rows are kept as they are.

    With ``table_path`` the new rows go to a log kept from run to run, in which the run ``run_id`` (by default a new one)
    has one row for each payload, however often it is repeated.  The result is the log
    below ``root`` followed by the appended rows.
    """
    run = out or new_run_dir(spark, "load_audit_log")
    log_table = KeptLog(spark, table_path or f"{run}/fetch_log")
    log_table.append(payload_log_rows(read_table(spark, root, "daily_payloads"), load_time), run_id or run.rsplit("/", 1)[-1])
    return read_table(spark, root, "fetch_log").unionByName(log_table.rows().drop("entry", "run"))


def payload_log_rows(payloads: DataFrame, load_time, parsed: DataFrame | None = None, flows: DataFrame | None = None) -> DataFrame:
    """One log row for each payload, named by its id."""
    counts = quotes.payload_valid_counts(payloads, parsed, flows)
    return audits.load_log_rows(counts, load_time, F.col("payload_id").cast("string").alias("entry"))


def _quoted_stocks(payloads: DataFrame) -> DataFrame:
    """Name and market of every stock with a valid quote, from its first one."""
    valid = quotes.valid_quotes(payloads)
    market = F.when(F.col("feed") == quotes.TSE_FEED, "TSE").otherwise("TPEX")
    order = F.struct(*[F.col(c) for c in quotes.ORDER_COLUMNS])
    return valid.groupBy("stock_code").agg(
        F.min_by(F.struct(F.col("stock_name"), market.alias("market")), order).alias("v")
    ).select("stock_code", "v.stock_name", "v.market")


def register_new_stocks(spark: SparkSession, root: str, as_of="2026-05-15", load_time=DEFAULT_LOAD_TIME,
                        out: str | None = None, table_path: str | None = None) -> DataFrame:
    """Append stocks seen in the quote feeds but missing from the master; existing ones never change.

    The master is kept at ``table_path``, by default in the run folder, and starts from the ``listed_stocks``
    below ``root``.  Returns the stocks that this run added.
    """
    run = out or new_run_dir(spark, "register_new_stocks")
    master = KeptTable(spark, table_path or f"{run}/listed_stocks", "listed_stocks")
    master.start(read_table(spark, root, "listed_stocks"))
    seen = _quoted_stocks(read_table(spark, root, "daily_payloads"))
    write_table(merge.register_new_stocks(master.current(), seen, _date(as_of)), f"{run}/listed_stocks_new")
    new = spark.read.parquet(f"{run}/listed_stocks_new")
    master.append(_master_rows(new, load_time), new_load())
    return new.select("stock_code", "stock_name", "market", "list_date")


def _master_rows(new: DataFrame, load_time) -> DataFrame:
    """New stocks as rows of the master: names without surrounding white space, no industry yet."""
    return new.select(
        "stock_code", F.regexp_replace("stock_name", r"(?U)^\s+|\s+$", "").alias("stock_name"), "market",
        F.lit(None).cast("string").alias("industry"), "list_date", F.lit(load_time).cast("timestamp_ntz").alias("created_at"),
    )


def refresh_stock_master(spark: SparkSession, root: str, as_of="2026-05-15", load_time=DEFAULT_LOAD_TIME,
                         out: str | None = None, table_path: str | None = None) -> DataFrame:
    """Add newly quoted stocks to the master, then fill industries from the revenue feed.

    With ``table_path`` the master is kept there from run to run, starting from the
    ``listed_stocks`` below ``root``.  Returns the whole master; ``is_new`` and
    ``industry_changed`` mark what this run did.
    """
    run = out or new_run_dir(spark, "refresh_stock_master")
    kept = KeptTable(spark, table_path, "listed_stocks") if table_path else None
    if kept:
        kept.start(read_table(spark, root, "listed_stocks"))
    master = kept.current() if kept else read_table(spark, root, "listed_stocks")
    new = _master_rows(merge.register_new_stocks(master, _quoted_stocks(read_table(spark, root, "daily_payloads")), _date(as_of)), load_time)
    grown = master.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    feed = revenue.feed_industries(read_table(spark, root, "revenue_files"), "TSE")
    write_table(merge.sync_stock_industry(grown, feed).withColumnRenamed("changed", "industry_changed"), f"{run}/listed_stocks")
    result = spark.read.parquet(f"{run}/listed_stocks")
    if kept:
        kept.replace(result.drop("is_new", "industry_changed"), new_load())
    added, changed = result.agg(F.count_if("is_new"), F.count_if("industry_changed")).first()
    log.info("refresh_stock_master: %d stocks added, %d industries changed", added, changed)
    return result


# ---- institutional flows ------------------------------------------------

def load_institutional_flows(spark: SparkSession, root: str, out: str | None = None, table_path: str | None = None) -> DataFrame:
    """Parse INST_ALL payloads, quarantine rejects and merge net flows into the flows table."""
    run = out or new_run_dir(spark, "load_institutional_flows")
    payloads = read_table(spark, root, "daily_payloads")
    write_table(quotes.inst_rows(payloads), f"{run}/parsed_flows")
    parsed = spark.read.parquet(f"{run}/parsed_flows")
    write_table(parsed.where(F.col("reason").isNotNull()).select("payload_id", "position", "trade_date", "stock_code", "reason"),
                f"{run}/flow_quarantine")
    batch = quotes.latest_per_key(parsed.where(F.col("reason").isNull()), BAR_KEYS, quotes.FLOW_COLUMNS).select(
        *BAR_KEYS, *quotes.FLOW_COLUMNS
    )
    return _merge_table(spark, "institutional_investors", batch, BAR_KEYS, quotes.FLOW_COLUMNS, run, table_path)


# ---- monthly revenue ----------------------------------------------------

def load_monthly_revenue(spark: SparkSession, root: str, out: str | None = None, table_path: str | None = None) -> DataFrame:
    """Parse listed-market revenue files, merge by (stock, month) and sync industries into the master."""
    run = out or new_run_dir(spark, "load_monthly_revenue")
    files = read_table(spark, root, "revenue_files").where(F.col("market") == "TSE")
    write_table(revenue.validate_revenue(revenue.revenue_lines(files)), f"{run}/parsed_revenue")
    parsed = spark.read.parquet(f"{run}/parsed_revenue")
    write_table(parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "stock_code", "reason"),
                f"{run}/revenue_quarantine")
    valid = parsed.where(F.col("reason").isNull())
    keys = ["stock_code", "year_month"]
    batch = quotes.latest_per_key(valid, keys, revenue.REVENUE_COLUMNS[2:], revenue.FILE_ORDER).select(*revenue.REVENUE_COLUMNS)
    stored = _merge_table(spark, "monthly_revenue", batch, keys, revenue.REVENUE_COLUMNS[2:], run, table_path)

    order = F.struct(*[F.col(c) for c in revenue.FILE_ORDER])
    feed = valid.where(F.col("industry") != "").groupBy("stock_code").agg(F.max_by("industry", order).alias("feed_industry"))
    synced = merge.sync_stock_industry(read_table(spark, root, "listed_stocks"), feed)
    write_table(synced, f"{run}/listed_stocks")
    changed = spark.read.parquet(f"{run}/listed_stocks").where("changed").count()
    log.info("load_monthly_revenue: %d industries changed", changed)
    return stored.select(*revenue.REVENUE_COLUMNS)


def sync_stock_industry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Copy non-empty feed industries into the stock master; ``changed`` marks replaced rows."""
    run = out or new_run_dir(spark, "sync_stock_industry")
    feed = revenue.feed_industries(read_table(spark, root, "revenue_files"), "TSE")
    synced = merge.sync_stock_industry(read_table(spark, root, "listed_stocks"), feed)
    write_table(synced, f"{run}/listed_stocks")
    result = spark.read.parquet(f"{run}/listed_stocks")
    log.info("sync_stock_industry: %d rows changed", result.where("changed").count())
    return result.select("stock_code", "stock_name", "market", "industry", "list_date", "created_at", "changed")


# ---- quarterly ----------------------------------------------------------

def load_quarterly_filings(spark: SparkSession, root: str, out: str | None = None, table_path: str | None = None) -> DataFrame:
    """Parse margin and EPS files, join per stock and quarter and merge into quarterly profit."""
    run = out or new_run_dir(spark, "load_quarterly_filings")
    files = read_table(spark, root, "quarterly_files")
    write_table(quarterly.quarterly_rejects(files), f"{run}/quarterly_quarantine")
    batch = quarterly.quarterly_filings(files).withColumn("source", F.lit("filing"))
    keys = ["stock_code", "year", "quarter"]
    stored = _merge_table(spark, "quarterly_profit", batch, keys, [*quarterly.QUARTERLY_COLUMNS[3:], "source"], run, table_path)
    return stored.select(*quarterly.QUARTERLY_COLUMNS)


def backfill_quarterly_statements(spark: SparkSession, root: str, revenue_scale: int = 1,
                                  out: str | None = None, table_path: str | None = None) -> DataFrame:
    """Statement payloads -> quarterly rows merged into quarterly profit, leaving stock_name alone."""
    run = out or new_run_dir(spark, "backfill_quarterly_statements")
    payloads = read_table(spark, root, "statement_payloads")
    rows = statements.statement_rows(payloads, revenue_scale).withColumn("source", F.lit("statement"))
    keys = ["stock_code", "year", "quarter"]
    updates = ["revenue", "gross_margin", "operating_margin", "pretax_margin", "aftertax_margin", "eps", "source"]
    stored = _merge_table(spark, "quarterly_profit", rows.drop("stock_name"), keys, updates, run, table_path)
    result = stored.select(*quarterly.QUARTERLY_COLUMNS)
    write_table(statements.statement_load_summary(payloads, result), f"{run}/load_summary")
    return result


def consolidate_quarterly_profit(spark: SparkSession, root: str, out: str | None = None, table_path: str | None = None) -> DataFrame:
    """The quarterly profit table from both of its sources: filings first, then statements merged over them.

    ``source`` says which of the two supplied a row's figures.  With ``table_path`` the table is kept there from run to run.
    """
    run = out or new_run_dir(spark, "consolidate_quarterly_profit")
    path = table_path or f"{run}/quarterly_profit"
    load_quarterly_filings(spark, root, f"{run}/filings", path)
    backfill_quarterly_statements(spark, root, out=f"{run}/statements", table_path=path)
    return KeptTable(spark, path, "quarterly_profit").current()


# ---- index bars ---------------------------------------------------------

def load_index_bars(spark: SparkSession, root: str, cutoff="2025-12-31", end_date="2026-05-15",
                    out: str | None = None, table_path: str | None = None) -> DataFrame:
    """Append the index bars newer than each symbol's latest stored one.

    The table is kept at ``table_path``, by default in the run folder, and starts with the bars up to ``cutoff``.
    """
    run = out or new_run_dir(spark, "load_index_bars")
    table = KeptTable(spark, table_path or f"{run}/us_index_kline", "us_index_kline")
    inserted = append_index_bars(table, read_table(spark, root, "index_history"), cutoff, end_date, new_load(), f"{run}/staged_increment")
    write_table(inserted.groupBy("symbol").agg(F.count(F.lit(1)).alias("inserted")), f"{run}/inserted_per_symbol")
    return table.current().select(*idx.INDEX_BAR_COLUMNS)


def append_index_bars(table: KeptTable, history: DataFrame, cutoff, end_date, load: int, staged: str) -> DataFrame:
    """Append newer index bars to a kept table, and return them."""
    cleaned = idx.clean_index_history(idx.with_row_position(history))
    table.start(idx.first_per_key(cleaned.where(F.col("trade_date") <= _date(cutoff))))
    write_table(idx.index_increment(cleaned, table.current(), end_date), staged)
    new = table.spark.read.parquet(staged)
    table.append(new, load)
    return new


# ---- sectors ------------------------------------------------------------

SECTOR_COLUMNS = [
    "sector_code", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume",
    "change_pct", "amount", "trades",
]


def daily_sector_bars(spark: SparkSession, root: str, out: str | None = None, table_path: str | None = None) -> DataFrame:
    """Volume-weighted sector bars per day merged into the (initially empty) sector bars."""
    run = out or new_run_dir(spark, "daily_sector_bars")
    batch = sectors.daily_sector_bars(
        read_table(spark, root, "price_bars"), read_table(spark, root, "listed_stocks"), read_table(spark, root, "sector_codes")
    )
    return _merge_table(
        spark, "sector_kline", batch, ["sector_code", "trade_date"],
        ["open_price", "high_price", "low_price", "close_price", "volume", "change_pct"], run, table_path,
        insert_defaults={"amount": merge.batch_col("amount"), "trades": merge.batch_col("trades")},
    )


def rebuild_sector_history(spark: SparkSession, root: str, out: str | None = None,
                           stocks: DataFrame | None = None, sector_codes: DataFrame | None = None) -> DataFrame:
    """Rebuild the whole sector bar history as a freshly written sector bars table (replacing the old one)."""
    run = out or new_run_dir(spark, "rebuild_sector_history")
    bars = sectors.rebuild_sector_history(
        read_table(spark, root, "price_bars"),
        stocks if stocks is not None else read_table(spark, root, "listed_stocks"),
        sector_codes if sector_codes is not None else read_table(spark, root, "sector_codes"),
    )
    write_table(bars.select("*", _month()), f"{run}/sector_kline", ["month"])
    return _read_back(spark, f"{run}/sector_kline", SECTOR_COLUMNS)


def sector_cleanup_migration(spark: SparkSession, root: str, run_time=DEFAULT_LOAD_TIME, out: str | None = None) -> DataFrame:
    """Recode depositary receipts, purge three sector codes, rebuild the industry dimension and sector history."""
    run = out or new_run_dir(spark, "sector_cleanup_migration")
    stocks = sectors.recode_industry(read_table(spark, root, "listed_stocks"))
    write_table(stocks, f"{run}/listed_stocks")
    codes = sectors.purge_sectors(read_table(spark, root, "sector_codes"), "code")
    write_table(codes, f"{run}/sector_codes")
    # Sector bars as they stood, without the purged codes.  The purged table is a
    # new folder partitioned by sector code, so the removed codes leave no partition behind.
    before = sectors.rebuild_sector_history(
        read_table(spark, root, "price_bars"), read_table(spark, root, "listed_stocks"), read_table(spark, root, "sector_codes")
    )
    write_table(sectors.purge_sectors(before, "sector_code"), f"{run}/sector_kline_purged", ["sector_code"])
    write_table(sectors.industry_dimension(spark.read.parquet(f"{run}/sector_codes"), run_time), f"{run}/industry")
    rebuild_sector_history(spark, root, out=f"{run}/rebuilt", stocks=spark.read.parquet(f"{run}/listed_stocks"),
                           sector_codes=spark.read.parquet(f"{run}/sector_codes"))
    return _read_back(spark, f"{run}/industry", ["code", "name", "updated_at"])


# ---- rankings -----------------------------------------------------------

RANK_COLUMNS = [
    "trade_date", "category", "rank", "stock_code", "name", "change_percent", "change_amount", "close_price", "volume",
]


def top50_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rankings for every trading day, written partitioned by day."""
    run = out or new_run_dir(spark, "top50_history")
    ranked = movers.top50_history(read_table(spark, root, "price_bars"), read_table(spark, root, "listed_stocks"))
    # One file per day: the ranking holds at most 100 rows per day.
    write_table(ranked.transform(lambda d: spread_for_write(d, "trade_date")), f"{run}/daily_top50", ["trade_date"])
    return _read_back(spark, f"{run}/daily_top50", RANK_COLUMNS)


def publish_daily_top50(spark: SparkSession, root: str, trade_date="2026-03-31", ranking_path: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Rank one day and replace that day in the kept ranking.

    An empty ranking still clears the day; other days are neither read nor written.  The
    ranking is kept at ``ranking_path``, by default in the run folder.
    """
    run = out or new_run_dir(spark, "publish_daily_top50")
    bars = read_table(spark, root, "price_bars")
    day = spark.range(1).select(movers.resolve_ranking_day(bars, _date(trade_date))).first()[0]
    write_table(movers.daily_top50(bars, read_table(spark, root, "listed_stocks"), trade_date), f"{run}/new_slices")
    new = spark.read.parquet(f"{run}/new_slices").select(*RANK_COLUMNS)
    KeptTable(spark, ranking_path or f"{run}/daily_top50", "daily_top50").replace(
        new, new_load(), (F.col("part") == f"{day:%Y-%m}") & (F.col("trade_date") == F.lit(day))
    )
    return new


def refresh_kept_rankings(ranking: KeptTable, bars: DataFrame, stocks: DataFrame, start, load: int, staged: str) -> DataFrame:
    """Recompute the kept ranking from the day ``start`` on, and return those days' rankings."""
    write_table(movers.refresh_rankings(bars, bars, stocks, start=F.lit(start).cast("date")), staged)
    refreshed = ranking.spark.read.parquet(staged).select(*RANK_COLUMNS)
    if start is not None:
        ranking.replace(refreshed, load, (F.col("part") >= f"{start:%Y-%m}") & (F.col("trade_date") >= F.lit(start)))
    return refreshed


def refresh_rankings_after_corrections(spark: SparkSession, root: str, load_time=DEFAULT_LOAD_TIME,
                                       ranking_path: str | None = None, out: str | None = None) -> DataFrame:
    """Merge landed quotes into the bars, then recompute rankings from the earliest affected day.

    The ranking is kept at ``ranking_path``, by default in the run folder, and starts as the ranking of the bars before the
    merge.  Days before the earliest change are neither read nor written.
    """
    run = out or new_run_dir(spark, "refresh_rankings_after_corrections")
    stocks = read_table(spark, root, "listed_stocks")
    before = read_table(spark, root, "price_bars")
    payloads = read_table(spark, root, "daily_payloads")
    write_table(quotes.validate_quotes(quotes.quote_rows(payloads)), f"{run}/parsed_quotes")
    parsed = spark.read.parquet(f"{run}/parsed_quotes")
    write_table(merge_quotes(before, payloads, load_time, parsed).select(*BAR_COLUMNS, _month()),
                f"{run}/daily_kline", ["month"])
    after = spark.read.parquet(f"{run}/daily_kline").select(*BAR_COLUMNS)
    batch = quotes.latest_per_key(parsed.where(F.col("reason").isNull()), BAR_KEYS, BAR_MEASURES).select(*BAR_KEYS, *BAR_MEASURES)
    start = spark.range(1).select(movers.earliest_batch_change(before, batch)).first()[0]
    ranking = KeptTable(spark, ranking_path or f"{run}/daily_top50", "daily_top50")
    ranking.start(movers.top50_history(before, stocks))
    return refresh_kept_rankings(ranking, after, stocks, start, new_load(), f"{run}/refreshed")
