"""Loads over tables kept from run to run: what a second run adds, replaces and leaves alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlake.operators import calendar, movers
from marketlake.plans import loads, pipeline
from marketlake.plans.kept import KeptLog, KeptTable
from marketlake.sources import quotes
from marketlake.tables import read_table

DAY = dt.date(2026, 3, 31)


def files_below(path) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def copied(spark, root, target, **changed):
    """A data folder with the given tables changed, and all others as they are."""
    os.makedirs(target)
    for file in os.listdir(root):
        if (name := file.removesuffix(".parquet")) in changed:
            changed[name].write.parquet(os.path.join(target, file))
        else:
            os.symlink(os.path.join(root, file), os.path.join(target, file))
    return str(target)


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_kept_table_holds_the_last_state(spark, tmp_path):
    """Made-up rankings: loads insert, change, remove and bring back rows."""
    table = KeptTable(spark, str(tmp_path / "ranking"), "daily_top50")

    def ranking(*entries):
        return spark.createDataFrame([(day, "gainer", rank, code, code, None, None, None, 1) for day, rank, code in entries], table.schema)

    other = dt.date(2026, 2, 3)
    table.replace(ranking((DAY, 1, "1000"), (DAY, 2, "2000"), (other, 1, "3000")), 1)
    before = files_below(tmp_path)
    one_day = F.col("trade_date") == F.lit(DAY)
    table.replace(ranking((DAY, 1, "2000")), 2, one_day)
    assert table.changes(2) == {"inserted": 0, "changed": 1, "removed": 1}
    assert {(r.trade_date, r.rank, r.stock_code) for r in table.current().collect()} == {(DAY, 1, "2000"), (other, 1, "3000")}
    table.replace(ranking(), 3, one_day)
    assert {r.stock_code for r in table.current().collect()} == {"3000"}
    assert before.items() <= files_below(tmp_path).items()
    table.replace(ranking((DAY, 1, "2000")), 4, one_day)
    assert table.changes(4) == {"inserted": 1, "changed": 0, "removed": 0}


def test_publishing_a_day_leaves_others_alone(spark, sf001, tmp_path):
    path = str(tmp_path / "ranking")
    earlier = loads.publish_daily_top50(spark, sf001, "2026-02-10", path).collect()
    before = files_below(path)
    published = loads.publish_daily_top50(spark, sf001, DAY, path).collect()
    kept = KeptTable(spark, path, "daily_top50")
    assert rows(kept.current().select(*loads.RANK_COLUMNS)) == sorted(map(tuple, earlier + published), key=str)
    assert before.items() <= files_below(path).items()
    assert all("part=2026-03" in f for f in files_below(path).keys() - before.keys())
    # Bars that never change rank nobody, which clears the day.
    flat = read_table(spark, sf001, "price_bars").withColumn("close", F.lit(10).cast("decimal(10,2)"))
    assert loads.publish_daily_top50(spark, copied(spark, sf001, tmp_path / "flat", price_bars=flat), DAY, path).collect() == []
    assert rows(kept.current().select(*loads.RANK_COLUMNS)) == sorted(map(tuple, earlier), key=str)


def test_catch_up_loads_only_lacking_days(spark, sf01, tmp_path):
    tables, payloads = str(tmp_path / "tables"), read_table(spark, sf01, "daily_payloads")
    late = dt.date(2026, 4, 16)
    first_root = copied(spark, sf01, tmp_path / "first", daily_payloads=payloads.where(F.col("trade_date") < F.lit(late)))
    first = pipeline.catch_up_load(spark, first_root, tables=tables).collect()
    base = read_table(spark, sf01, "price_bars")
    pending = {r.load_date: r.reason for r in calendar.pending_load_dates(spark, base, range_end="2026-05-15").collect()}
    assert {(r.load_date, r.feed, r.reason) for r in first} == {(d, f, why) for d, why in pending.items() for f in pipeline.FEEDS}

    second = pipeline.catch_up_load(spark, sf01, tables=tables).collect()
    quoted = {r.load_date for r in first if r.status == "ok" and r.feed in quotes.QUOTE_FEEDS}
    assert quoted and {r.load_date for r in second} == set(pending) - quoted
    assert {r.load_date for r in second if r.status == "ok"} > {late}

    wanted = payloads.where(F.col("trade_date").isin(list(pending)))
    chain = pipeline.LoadChain(spark, sf01, tables, loads.DEFAULT_LOAD_TIME)
    expected = loads.merge_quotes(base, wanted).select(*loads.BAR_COLUMNS)
    assert rows(chain.bars()) == rows(expected)
    ranking = chain.tables["daily_top50"].current().select(*loads.RANK_COLUMNS)
    first_day = min(quoted)
    assert rows(ranking) == rows(movers.top50_history(expected, read_table(spark, sf01, "listed_stocks")).where(F.col("trade_date") >= F.lit(first_day)))
    # Counts of the report, row by row.
    valid = quotes.valid_quotes(wanted).select("trade_date", "feed", "stock_code").distinct().collect()
    for r in first:
        if r.feed in quotes.QUOTE_FEEDS and r.load_date < late:
            assert r.records == len([v for v in valid if (v.trade_date, v.feed) == (r.load_date, r.feed)])
    stored = {d: n for d, n in expected.groupBy("trade_date").count().collect()}
    assert all(r.stored_rows == stored.get(r.load_date, 0) for r in second if r.feed in quotes.QUOTE_FEEDS)


def test_a_failed_step_does_not_stop_the_rest(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(quotes, "inst_rows", lambda payloads: payloads.select("no such column"))
    report = pipeline.catch_up_load(spark, sf001, tables=str(tmp_path / "tables")).collect()
    assert {r.status for r in report if r.feed == quotes.INST_FEED} == {"fail"}
    assert any(r.status == "ok" for r in report if r.feed != quotes.INST_FEED)


def test_runs_take_only_what_landed_since(spark, sf001, tmp_path):
    times = [dt.datetime(2026, 2, 1), dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1)]
    tables = str(tmp_path / "tables")
    report = {(r.run_no, r.table_name): r for r in pipeline.incremental_load_runs(spark, sf001, times, tables=tables).collect()}
    payloads, base = read_table(spark, sf001, "daily_payloads"), read_table(spark, sf001, "price_bars")
    before = {tuple(r[:2]): r for r in base.select(*loads.BAR_COLUMNS).collect()}
    for number, time in enumerate(times, 1):
        after = {tuple(r[:2]): r for r in loads.merge_quotes(base, payloads.where(F.col("landed_at") < F.lit(time))).select(*loads.BAR_COLUMNS).collect()}
        row = report[number, "daily_kline"]
        changed = sum(before[k] != after[k] for k in before)
        assert (row.inserted, row.changed, row.deleted, row.total_rows) == (len(after.keys() - before.keys()), changed, 0, len(after))
        before = after
    landed = payloads.count()
    assert sum(report[n, "fetch_history"].inserted for n in (1, 2)) == landed
    assert all((r.inserted, r.changed, r.deleted) == (0, 0, 0) for (n, _), r in report.items() if n == 3)
    chain = pipeline.LoadChain(spark, sf001, tables, loads.DEFAULT_LOAD_TIME)
    assert rows(chain.tables["daily_top50"].current()) == rows(movers.top50_history(chain.bars(), read_table(spark, sf001, "listed_stocks")))


def test_daily_pipeline_runs_every_step(spark, sf01, tmp_path):
    days, tables = [dt.date(2026, 3, 30), DAY], str(tmp_path / "tables")
    logged = pipeline.daily_pipeline(spark, sf01, days, tables=tables).collect()
    assert {r.table_name: r.status for r in logged if r.stock_code is None} == {
        n: "ok" for n in ("daily_kline", "institutional_investors", "sector_kline", "daily_top50", "us_index_kline")
    }
    landed = read_table(spark, sf01, "daily_payloads").where(F.col("trade_date").isin(days))
    assert len([r for r in logged if r.stock_code]) == landed.count()


def test_the_log_has_each_entry_of_a_run_once(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    once = loads.load_audit_log(spark, sf001, table_path=path, run_id="a").count()
    before = files_below(path)
    assert loads.load_audit_log(spark, sf001, table_path=path, run_id="a").count() == once
    landed = read_table(spark, sf001, "daily_payloads").count()
    assert loads.load_audit_log(spark, sf001, table_path=path, run_id="b").count() == once + landed
    assert before.items() <= files_below(path).items()
    assert KeptLog(spark, path).rows().groupBy("run", "entry").count().where("count > 1").isEmpty()


def test_later_index_bars_are_appended(spark, sf001, tmp_path):
    path = str(tmp_path / "index")
    early = loads.load_index_bars(spark, sf001, end_date="2026-02-15", table_path=path)
    early, before = rows(early), files_below(path)
    assert rows(loads.load_index_bars(spark, sf001, table_path=path)) == rows(loads.load_index_bars(spark, sf001))
    assert len(early) < KeptTable(spark, path, "us_index_kline").current().count()
    assert before.items() <= files_below(path).items()


def test_new_stocks_join_the_kept_master(spark, sf01, tmp_path):
    path = str(tmp_path / "master")
    stocks = read_table(spark, sf01, "listed_stocks")
    gone = stocks.orderBy("stock_code").first().stock_code
    fewer = copied(spark, sf01, tmp_path / "fewer", listed_stocks=stocks.where(F.col("stock_code") != gone))
    new = {r.stock_code for r in loads.register_new_stocks(spark, fewer, table_path=path).collect()}
    assert gone in new and loads.register_new_stocks(spark, fewer, table_path=path).collect() == []
    master = loads.refresh_stock_master(spark, fewer, table_path=path)
    assert {r.stock_code for r in master.collect()} == {r.stock_code for r in stocks.collect()} | new
    assert master.where("is_new").isEmpty()


@pytest.mark.parametrize("size", ["sf01", "odd"])
def test_statements_merge_over_filings(spark, size, request, tmp_path):
    root = request.getfixturevalue("sf01") if size == "sf01" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    path, key = str(tmp_path / "profit"), slice(0, 3)
    found = rows(loads.consolidate_quarterly_profit(spark, root, table_path=path))
    filings = {tuple(r[key]): r for r in loads.load_quarterly_filings(spark, root).collect()}
    statements = {tuple(r[key]): r for r in loads.backfill_quarterly_statements(spark, root).collect()}
    expected = [(*k, filings[k].stock_name if k in filings else None, *statements[k][4:], "statement") for k in statements]
    expected += [(*r, "filing") for k, r in filings.items() if k not in statements]
    assert found == sorted(map(tuple, expected), key=str)
    assert rows(loads.consolidate_quarterly_profit(spark, root, table_path=path)) == found


def test_a_second_refresh_changes_only_the_log(spark, sf001, tmp_path):
    first, second = ({r.table_name: r for r in pipeline.warehouse_refresh(spark, sf001, tables=str(tmp_path / "tables")).collect()} for _ in range(2))
    assert len(first) == 11
    assert {name for name in first if first[name] != second[name]} == {"fetch_history"}
    assert second["fetch_history"].row_count - first["fetch_history"].row_count == read_table(spark, sf001, "daily_payloads").count()
