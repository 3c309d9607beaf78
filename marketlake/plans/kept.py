"""Tables kept from run to run.

A kept table only grows.  A load appends the rows that it adds or changes, and a
mark for every row that it removes, each under the load's number; the current table is
the last state of every key.  No earlier file is touched, and a load that is
repeated, or starts again after it was cut short, appends only what is still
missing.  To shrink a table that has seen many loads, write its current rows to a new place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.operators import merge
from marketlake.plans.store import spread_for_write
from marketlake.tables import schema_of

_BY_MONTH = "date_format(trade_date, 'yyyy-MM')"

# Key columns of each kept table, and the expression whose values part its files.
KEPT_TABLES: dict[str, tuple[list[str], str]] = {
    "daily_kline": (["stock_code", "trade_date"], _BY_MONTH),
    "institutional_investors": (["stock_code", "trade_date"], _BY_MONTH),
    "sector_kline": (["sector_code", "trade_date"], _BY_MONTH),
    "daily_top50": (["trade_date", "category", "rank"], _BY_MONTH),
    "us_index_kline": (["symbol", "trade_date"], "'all'"),
    "monthly_revenue": (["stock_code", "year_month"], "year_month"),
    "quarterly_profit": (["stock_code", "year", "quarter"], "concat(year, quarter)"),
    "listed_stocks": (["stock_code"], "'all'"),
}


INSERTED, CHANGED, REMOVED = "inserted", "changed", "removed"


def new_load() -> int:
    """A load number later than all before it."""
    return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)


class KeptTable:
    """One kept table: ``name`` says its columns, keys and partitions, ``path`` where it is."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = schema_of(name)
        self.keys, self.part = KEPT_TABLES[name]
        self.values = [c for c in self.schema.names if c not in self.keys]

    def history(self, within: Column | None = None) -> DataFrame:
        """Every change so far with its ``load`` and ``change``; ``within`` is a condition on the partition, ``part``, and on keys."""
        schema = StructType([*self.schema, *StructType.fromDDL("load bigint, change string, part string")])
        try:
            rows = self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return rows if within is None else rows.where(within)

    def current(self, within: Column | None = None) -> DataFrame:
        """The last state of every key."""
        state = F.struct(*self.values, "change")
        last = self.history(within).groupBy(*self.keys).agg(F.max_by(state, "load").alias("last")).where(f"last.change != '{REMOVED}'")
        return last.select(*[c if c in self.keys else F.col("last")[c].alias(c) for c in self.schema.names])

    def changes(self, load: int) -> dict[str, int]:
        """How many rows a load inserted, changed and removed."""
        counts = self.history().where(F.col("load") == load).groupBy("change").agg(F.count_distinct(*self.keys).alias("n"))
        return dict.fromkeys((INSERTED, CHANGED, REMOVED), 0) | {r.change: r.n for r in counts.collect()}

    def touched(self, rows: DataFrame) -> Column | None:
        """The condition for the partitions that ``rows`` belong to, which are as many as the periods in them."""
        parts = [r.part for r in rows.select(F.expr(self.part).alias("part")).distinct().collect() if r.part is not None]
        return F.col("part").isin(parts) if parts else None

    def start(self, rows: DataFrame) -> None:
        """Fill a table that no load has changed yet; a start that was cut short is completed."""
        if self.history().where("load > 0").isEmpty():
            self.replace(rows, load=0)

    def append(self, rows: DataFrame, load: int) -> None:
        """Add rows whose keys are known to be new."""
        self._write(rows.withColumn("change", F.lit(INSERTED)), load)

    def merge(self, batch: DataFrame, updates: Sequence[str], load: int, insert_defaults: Mapping[str, Column] | None = None,
              replace_when: Column | None = None, unwatched: Sequence[str] = ()) -> None:
        """Update and insert the rows of ``batch``, one for each key, by the rules of :func:`merge.merge_by_key`.

        ``batch`` is read twice, so pass written rows.  Only the partitions that it touches are
        read.  A difference in ``unwatched`` columns alone is kept, but does not count as a change.
        """
        batch = batch.dropna(subset=self.keys)
        within = self.touched(batch)
        if within is not None:
            merged = merge.merge_by_key(self.current(within), batch, self.keys, updates, insert_defaults, replace_when, "change", unwatched)
            self._write(merged.where("change is not null"), load)

    def replace(self, rows: DataFrame, load: int, within: Column | None = None) -> None:
        """Make ``rows`` the whole contents of what is ``within``, or of the table; what they lack is removed."""
        was = self.current(within).select(*self.keys, F.struct(*self.values).alias("was"))
        now = rows.select(*self.keys, F.struct(*self.values).alias("now")).dropDuplicates(self.keys)
        change = (
            F.when(F.col("now").isNull(), REMOVED).when(F.col("was").isNull(), INSERTED).when(~F.col("was").eqNullSafe(F.col("now")), CHANGED)
        )
        changed = was.join(now, self.keys, "full").withColumn("change", change).where("change is not null")
        self._write(changed.select(*self.keys, "now.*", "change"), load)

    def _write(self, rows: DataFrame, load: int) -> None:
        rows = rows.select(*self.schema.names, F.lit(load).cast("bigint").alias("load"), "change", F.expr(self.part).alias("part"))
        spread_for_write(rows, "part").write.mode("append").partitionBy("part").parquet(self.path)


class KeptLog:
    """The load log, kept from run to run: a run adds each of its entries once, however often it is repeated."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = StructType([*schema_of("fetch_log"), *StructType.fromDDL("entry string, run string")])

    def rows(self) -> DataFrame:
        """Every log row, with the run that wrote it and the payload or day that it is about."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame, run: str) -> None:
        """Add log rows, each named by ``entry``, that this run has not added yet."""
        known = self.rows().where(F.col("run") == run).select("entry")
        fresh = rows.join(known, "entry", "left_anti").withColumn("run", F.lit(run))
        fresh.select(*self.schema.names).write.mode("append").partitionBy("run").parquet(self.path)
