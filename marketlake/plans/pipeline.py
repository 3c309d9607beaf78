"""The daily load chain over kept tables, and the jobs that decide what it loads.

One load takes a set of landed payloads through these steps, in order: quotes -> daily
bars, flows -> institutional flows, sector bars and rankings of the days whose bars
changed, index bars after each index's latest stored one.  A step that fails is
recorded and the rest go on with what is stored.  Every table is kept from run to run (see
:mod:`marketlake.plans.kept`), so a run costs what is new and not what is stored.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import audits, calendar, merge, movers, sectors
from marketlake.plans import loads
from marketlake.plans.kept import CHANGED, INSERTED, REMOVED, KeptLog, KeptTable, new_load
from marketlake.plans.store import new_run_dir, write_table
from marketlake.sources import index_bars as idx
from marketlake.sources import quarterly, quotes, revenue
from marketlake.tables import read_table, schema_of

log = logging.getLogger(__name__)

FEEDS = (*quotes.QUOTE_FEEDS, quotes.INST_FEED)


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


class LoadChain:
    """The tables of the chain below ``tables``; bars start from those below ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables: str, load_time):
        self.spark, self.root, self.load_time = spark, root, load_time
        self.tables = {n: KeptTable(spark, f"{tables}/{n}", n) for n in
                       ("daily_kline", "institutional_investors", "sector_kline", "daily_top50", "us_index_kline")}
        self.log = KeptLog(spark, f"{tables}/fetch_history")
        self.tables["daily_kline"].start(loads.with_arrival(read_table(spark, root, "price_bars")))

    def bars(self) -> DataFrame:
        return self.tables["daily_kline"].current().select(*loads.BAR_COLUMNS)

    def load(self, payloads: DataFrame, load: int, run: str, index_end="2026-05-15", index_cutoff="2025-12-31") -> list[tuple[str, str, str | None]]:
        """Load ``payloads`` under the number ``load``; returns each step's name, status and error.

        The parsed rows stay below ``run``, as ``parsed_quotes`` and ``parsed_flows``.
        """
        spark, tables = self.spark, self.tables
        stocks, codes = (read_table(spark, self.root, n) for n in ("listed_stocks", "sector_codes"))
        steps: list[tuple[str, str, str | None]] = []

        def step(name: str, action: Callable[[], object]) -> None:
            try:
                action()
                steps.append((name, "ok", None))
            except Exception as exc:
                log.exception("step %s failed", name)
                steps.append((name, "failed", f"{type(exc).__name__}: {exc}"))

        def load_bars():
            valid = spark.read.parquet(write_table(quotes.validate_quotes(quotes.quote_rows(payloads)), f"{run}/parsed_quotes"))
            loads.merge_kept_quotes(tables["daily_kline"], valid.where("reason is null"), load, self.load_time, f"{run}/quote_batch")

        def load_flows():
            rows = spark.read.parquet(write_table(quotes.inst_rows(payloads), f"{run}/parsed_flows"))
            latest = quotes.latest_per_key(rows.where("reason is null"), loads.BAR_KEYS, quotes.FLOW_COLUMNS)
            batch = spark.read.parquet(write_table(latest.select(*loads.BAR_KEYS, *quotes.FLOW_COLUMNS), f"{run}/flow_batch"))
            tables["institutional_investors"].merge(batch, quotes.FLOW_COLUMNS, load)

        def load_sector_bars():
            # A day's change needs the sector's close on the calendar day before, so the day after is built anew too.
            built_for = self.changed_days(load).select(F.explode(F.array("trade_date", F.date_add("trade_date", 1))).alias("trade_date")).distinct()
            needed = built_for.select(F.explode(F.array("trade_date", F.date_sub("trade_date", 1))).alias("trade_date")).distinct()
            built = sectors.daily_sector_bars(self.bars().join(needed, "trade_date", "left_semi"), stocks, codes)
            write_table(built.join(built_for, "trade_date", "left_semi"), f"{run}/sector_batch")
            tables["sector_kline"].merge(
                spark.read.parquet(f"{run}/sector_batch"), ["open_price", "high_price", "low_price", "close_price", "volume", "change_pct"], load,
                {"amount": merge.batch_col("amount"), "trades": merge.batch_col("trades")},
            )

        def refresh_rankings():
            start = self.changed_days(load).agg(F.min("trade_date")).first()[0]
            if start is not None:
                loads.refresh_kept_rankings(tables["daily_top50"], self.bars(), stocks, start, load, f"{run}/rankings")

        def load_index():
            loads.append_index_bars(tables["us_index_kline"], read_table(spark, self.root, "index_history"), index_cutoff, index_end, load, f"{run}/index_batch")

        step("daily_kline", load_bars)
        step("institutional_investors", load_flows)
        step("sector_kline", load_sector_bars)
        step("daily_top50", refresh_rankings)
        step("us_index_kline", load_index)
        return steps

    def changed_days(self, load: int) -> DataFrame:
        """The days on which a load inserted or changed bars."""
        rows = self.tables["daily_kline"].history().where((F.col("load") == load) & F.col("change").isin(INSERTED, CHANGED))
        return rows.select("trade_date").distinct()

    def log_payloads(self, payloads: DataFrame, run: str) -> None:
        """Add a log row for each payload, from the rows that :meth:`load` parsed."""
        parsed, flows = (self.spark.read.parquet(f"{run}/{n}") for n in ("parsed_quotes", "parsed_flows"))
        self.log.append(loads.payload_log_rows(payloads, self.load_time, parsed, flows), run.rsplit("/", 1)[-1])


def daily_pipeline(spark: SparkSession, root: str, dates: Iterable | None = None, load_time=loads.DEFAULT_LOAD_TIME,
                   out: str | None = None, tables: str | None = None) -> DataFrame:
    """Run the chain for the payloads of ``dates`` (default: every landed trade date).

    The tables are kept below ``tables``, by default in the run folder.  Returns this run's
    log rows: one for each payload and one for each step.
    """
    run = out or new_run_dir(spark, "daily_pipeline")
    payloads = read_table(spark, root, "daily_payloads")
    if dates is not None:
        payloads = payloads.where(F.col("trade_date").isin(sorted({_date(d) for d in dates})))
    chain = LoadChain(spark, root, tables or f"{run}/tables", load_time)
    steps = chain.load(payloads, new_load(), run)
    chain.log_payloads(payloads, run)
    chain.log.append(audits.job_log_rows(spark, steps, load_time).withColumn("entry", F.col("table_name")), name := run.rsplit("/", 1)[-1])
    return chain.log.rows().where(F.col("run") == name).select(*schema_of("fetch_log").names)


def catch_up_load(spark: SparkSession, root: str, as_of="2026-03-31", lookback: int = 5, range_start="2026-04-01", range_end="2026-05-15",
                  load_time=loads.DEFAULT_LOAD_TIME, out: str | None = None, tables: str | None = None) -> DataFrame:
    """Load exactly the days that the warehouse still lacks, and report what each brought.

    The days are those of :func:`calendar.pending_load_dates`, without those that an earlier run over the same ``tables`` loaded
    quotes for.  One row per day and feed, even if nothing landed: its payloads, the stocks with a valid row in them
    (``records``), and the rows stored for the day after the run.  The log gets one row per day and feed.
    """
    run = out or new_run_dir(spark, "catch_up_load")
    chain = LoadChain(spark, root, tables or f"{run}/tables", load_time)
    loaded = chain.log.rows().where((F.col("table_name") == "daily_kline") & (F.col("status") == "ok")).select(F.col("start_date").alias("load_date"))
    pending = calendar.pending_load_dates(spark, chain.bars(), as_of, lookback, False, range_start, range_end).join(loaded, "load_date", "left_anti")
    # As many rows as there are days to load.
    days = [(r.load_date, r.reason) for r in pending.collect()]
    payloads = read_table(spark, root, "daily_payloads").where(F.col("trade_date").isin([d for d, _ in days]))
    steps = chain.load(payloads, new_load(), run)

    def per_day(rows: DataFrame, name: str, count) -> DataFrame:
        return rows.groupBy(F.col("trade_date").alias("load_date"), *[c for c in rows.columns if c == "feed"]).agg(count.alias(name))

    failed = {name for name, status, _ in steps if status != "ok"}
    parsed = [spark.read.parquet(f"{run}/{rows}").where("reason is null").select("trade_date", "feed", "stock_code")
              for rows, table in (("parsed_quotes", "daily_kline"), ("parsed_flows", "institutional_investors")) if table not in failed]
    empty = spark.createDataFrame([], "trade_date date, feed string, stock_code string")
    valid = empty.unionByName(parsed[0]) if len(parsed) == 1 else parsed[0].unionByName(parsed[1]) if parsed else empty
    stored = [
        per_day(chain.tables[table].current().where(F.col("trade_date").isin([d for d, _ in days])), "stored_rows", F.count("*"))
        .withColumn("feed", F.explode(F.array(*map(F.lit, feeds))))
        for table, feeds in (("daily_kline", quotes.QUOTE_FEEDS), ("institutional_investors", (quotes.INST_FEED,)))
    ]
    spine = spark.createDataFrame(days, "load_date date, reason string").withColumn("feed", F.explode(F.array(*map(F.lit, FEEDS))))
    report = spine
    for counts in (per_day(payloads, "payloads", F.count("*")), per_day(valid, "records", F.count_distinct("stock_code")), stored[0].unionByName(stored[1])):
        report = report.join(counts, ["load_date", "feed"], "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    report = report.select(
        "load_date", "feed", "reason", number("payloads"), number("records"),
        F.when(F.col("records") > 0, "ok").otherwise("fail").alias("status"), number("stored_rows"),
    )
    report = spark.read.parquet(write_table(report, f"{run}/report"))
    per_feed = report.withColumn("trade_date", F.col("load_date"))
    chain.log.append(audits.load_log_rows(per_feed, load_time, F.concat_ws(" ", "feed", "load_date").alias("entry")), run.rsplit("/", 1)[-1])
    return report


RUN_TIMES = tuple(dt.datetime(2026, *day) for day in ((3, 1), (4, 1), (5, 1), (7, 1), (7, 1)))


def incremental_load_runs(spark: SparkSession, root: str, run_times: Sequence[dt.datetime] = RUN_TIMES, load_time=loads.DEFAULT_LOAD_TIME,
                          out: str | None = None, tables: str | None = None) -> DataFrame:
    """Run the chain once for each of ``run_times`` over the same tables, and report what every run changed.

    A run takes the payloads that landed before its time and that no earlier run took; the load log remembers them.  One row
    per run and table: rows inserted, changed and deleted by key, and the rows afterwards.
    """
    run = out or new_run_dir(spark, "incremental_load_runs")
    chain = LoadChain(spark, root, tables or f"{run}/tables", load_time)
    reported = {n: t for n, t in chain.tables.items() if n != "sector_kline"}
    cleaned = idx.clean_index_history(idx.with_row_position(read_table(spark, root, "index_history")))
    reported["us_index_kline"].start(idx.first_per_key(cleaned.where(F.col("trade_date") <= F.lit("2025-12-31").cast("date"))))
    reported["daily_top50"].start(movers.top50_history(chain.bars(), read_table(spark, root, "listed_stocks")))
    totals = {name: table.current().count() for name, table in reported.items()}
    logged = chain.log.rows().count()
    totals["fetch_history"] = read_table(spark, root, "fetch_log").count() + logged
    rows, first = [], new_load()
    for number, time in enumerate(run_times, 1):
        taken = chain.log.rows().select(F.col("entry").cast("bigint").alias("payload_id"))
        fresh = read_table(spark, root, "daily_payloads").where(F.col("landed_at") < F.lit(time).cast("timestamp_ntz")).join(taken, "payload_id", "left_anti")
        fresh = spark.read.parquet(write_table(fresh, f"{run}/run{number}/payloads"))
        steps = chain.load(fresh, first + number, f"{run}/run{number}", index_end=time.date() - dt.timedelta(days=1))
        if errors := [error for _, _, error in steps if error]:
            raise RuntimeError(f"run {number}: {'; '.join(errors)}")
        chain.log_payloads(fresh, f"{run}/run{number}")
        changes = {name: table.changes(first + number) for name, table in reported.items()}
        now = chain.log.rows().count()
        changes["fetch_history"], logged = {INSERTED: now - logged, CHANGED: 0, REMOVED: 0}, now
        for name, change in changes.items():
            totals[name] += change[INSERTED] - change[REMOVED]
            rows.append((number, name, change[INSERTED], change[CHANGED], change[REMOVED], totals[name]))
    return spark.createDataFrame(rows, "run_no int, table_name string, inserted bigint, changed bigint, deleted bigint, total_rows bigint")


def warehouse_refresh(spark: SparkSession, root: str, load_time=loads.DEFAULT_LOAD_TIME, out: str | None = None, tables: str | None = None) -> DataFrame:
    """Load every landed feed into its kept table, rebuild the derived tables, and report each table's size and span.

    The tables are kept below ``tables``, by default in the run folder.  Loading the same feeds again changes only the load
    log, which gains the new run's rows.
    """
    run = out or new_run_dir(spark, "warehouse_refresh")
    at = lambda name: f"{tables or f'{run}/tables'}/{name}"
    part = lambda name: {"out": f"{run}/{name}", "table_path": at(name)}
    stocks = loads.refresh_stock_master(spark, root, load_time=load_time, **part("listed_stocks")).drop("is_new", "industry_changed")
    bars = loads.load_daily_quotes(spark, root, load_time, **part("daily_kline"))
    codes = read_table(spark, root, "sector_codes")
    combined = revenue.monthly_revenue_combined(read_table(spark, root, "revenue_files"))
    write_table(combined.where("source = 'TPEX'"), f"{run}/monthly_revenue_tpex")
    rebuilt = {"sector_kline": sectors.rebuild_sector_history(bars, stocks, codes), "daily_top50": movers.top50_history(bars, stocks)}
    for name, rows in rebuilt.items():
        KeptTable(spark, at(name), name).replace(rows, new_load())
    contents = {
        "stock_basic": stocks,
        "daily_kline": bars,
        "institutional_investors": loads.load_institutional_flows(spark, root, **part("institutional_investors")),
        "monthly_revenue": loads.load_monthly_revenue(spark, root, **part("monthly_revenue")),
        "monthly_revenue_tpex": spark.read.parquet(f"{run}/monthly_revenue_tpex"),
        "quarterly_profit": loads.consolidate_quarterly_profit(spark, root, **part("quarterly_profit")).select(*quarterly.QUARTERLY_COLUMNS),
        "us_index_kline": loads.load_index_bars(spark, root, **part("us_index_kline")),
        "fetch_history": loads.load_audit_log(spark, root, load_time, run_id=run.rsplit("/", 1)[-1], **part("fetch_history")).drop("stock_code"),
        "sectors": codes,
        **{name: KeptTable(spark, at(name), name).current() for name in rebuilt},
    }
    sizes = []
    for name, rows in contents.items():
        # Sector bars and index bars have no stocks; the log's stock_code is a feed.
        of = lambda column, total, kind: (total(column) if column in rows.columns else F.lit(None)).cast(kind)
        sizes.append(rows.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"), of("stock_code", F.count_distinct, "bigint").alias("stocks"),
            of("trade_date", F.min, "date").alias("first_date"), of("trade_date", F.max, "date").alias("last_date"),
        ))
    report = sizes[0]
    for row in sizes[1:]:
        report = report.unionByName(row)
    return spark.read.parquet(write_table(report, f"{run}/report"))
