"""Set-based table maintenance: keyed merges, slice replacement, anti-join inserts.

Parquet has no MERGE statement, so each maintenance step is a pure
``(target, batch) -> new target`` transform; the plans layer writes the
result.  A matched row takes the listed update columns from the batch (NULLs
included, decided by a presence flag rather than ``coalesce``) and keeps every
other column; a new row takes insert-only defaults computed from the batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN_T, _IN_B = "__in_target", "__in_batch"


def merge_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_defaults: Mapping[str, Column] | None = None,
    replace_when: Column | None = None,
    change: str | None = None,
    unwatched: Sequence[str] = (),
) -> DataFrame:
    """Full outer merge of a batch (one row per key) into a target.

    ``insert_defaults`` maps target columns that the batch does not update to an
    expression over batch columns (referenced as ``F.col(name)``; key columns by
    their own name).  ``replace_when`` optionally restricts which matched rows
    take the batch values; it may reference target columns as ``__t_<name>``
    and batch columns as ``__b_<name>``.  ``change`` names a further column that says
    'inserted' or 'changed', 'confirmed' where only ``unwatched`` columns differ, NULL for
    rows that stay as they were.
    """
    insert_defaults = dict(insert_defaults or {})
    keys = list(keys)
    tcols = [c for c in target.columns if c not in keys]
    bcols = [c for c in batch.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"__t_{c}") for c in tcols], F.lit(True).alias(_IN_T))
    b = batch.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in bcols], F.lit(True).alias(_IN_B))
    j = t.join(b, keys, "full")
    in_b = F.col(_IN_B).isNotNull()
    in_t = F.col(_IN_T).isNotNull()
    take_batch = in_b if replace_when is None else (in_b & (~in_t | F.coalesce(replace_when, F.lit(False))))

    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(take_batch, F.col(f"__b_{c}")).otherwise(F.col(f"__t_{c}")).alias(c))
        elif c in insert_defaults:
            out.append(F.when(in_t, F.col(f"__t_{c}")).otherwise(insert_defaults[c]).alias(c))
        else:
            out.append(F.col(f"__t_{c}").alias(c))
    if change:
        def differ(cols):
            return ~F.struct(*[F.col(f"__t_{c}") for c in cols]).eqNullSafe(F.struct(*[F.col(f"__b_{c}").alias(f"__t_{c}") for c in cols]))

        watched = [c for c in update_cols if c not in unwatched]
        what = F.when(in_b & ~in_t, "inserted").when(take_batch & differ(watched), "changed")
        out.append((what.when(take_batch & differ(unwatched), "confirmed") if unwatched else what).alias(change))
    return j.select(*out)


def merge_touched_partitions(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    partition_of: Column,
    insert_defaults: Mapping[str, Column] | None = None,
    replace_when: Column | None = None,
    touched: Sequence | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge restricted to the partitions (e.g. months) the batch touches.

    ``partition_of`` computes the partition value from the key columns.
    Returns ``(merged_touched, untouched)``: only target rows in touched
    partitions take part in the keyed join; the rest pass through an
    anti-join against the small list of touched partitions, so the bulk of a
    long history is neither shuffled nor rewritten.  A caller that knows the
    touched partitions passes them as ``touched``; the target is then split by
    a plain filter.
    """
    if touched is not None:
        hit = F.coalesce(partition_of.isin(list(touched)), F.lit(False))
        return merge_by_key(target.where(hit), batch, keys, update_cols, insert_defaults, replace_when), target.where(~hit)
    part = "__partition"
    touched = batch.select(partition_of.alias(part)).distinct()
    t = target.withColumn(part, partition_of)
    in_touched = t.join(touched, part, "left_semi").drop(part)
    untouched = t.join(touched, part, "left_anti").drop(part)
    merged = merge_by_key(in_touched, batch, keys, update_cols, insert_defaults, replace_when)
    return merged, untouched


def batch_col(name: str) -> Column:
    """Reference a batch column inside ``insert_defaults`` or ``replace_when``."""
    return F.col(f"__b_{name}")


def target_col(name: str) -> Column:
    return F.col(f"__t_{name}")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target`` (the existing row always wins)."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def replace_slices(target: DataFrame, new_rows: DataFrame, slices: DataFrame, slice_keys: Sequence[str]) -> DataFrame:
    """Drop every requested slice from ``target`` and add ``new_rows``.

    ``slices`` lists the requested slice keys, so a slice whose new ranking is
    empty is still cleared.
    """
    kept = target.join(slices.select(*slice_keys).distinct(), list(slice_keys), "left_anti")
    return kept.unionByName(new_rows.select(*target.columns))


def register_new_stocks(stocks: DataFrame, seen: DataFrame, list_date) -> DataFrame:
    """Stocks seen in the feeds but absent from the master, with a listing date.

    ``seen`` has one row per code (stock_code, stock_name, market).  Existing
    stocks are never output or renamed.
    """
    new = seen.join(stocks.select("stock_code"), "stock_code", "left_anti")
    return new.select("stock_code", "stock_name", "market", F.lit(list_date).cast("date").alias("list_date"))


def sync_stock_industry(stocks: DataFrame, feed_industry: DataFrame) -> DataFrame:
    """Copy a non-empty feed industry into the master where the stored one is NULL, empty or different.

    ``feed_industry`` has (stock_code, feed_industry); stocks absent from the
    master are never inserted.  ``changed`` marks the rows actually replaced; further
    columns of the master are kept.
    """
    j = stocks.join(feed_industry, "stock_code", "left")
    stored = F.col("industry")
    feed = F.col("feed_industry")
    change = feed.isNotNull() & (feed != "") & (stored.isNull() | (stored == "") | (stored != feed))
    industry = F.when(change, feed).otherwise(stored).alias("industry")
    return j.select(*[industry if c == "industry" else c for c in stocks.columns], change.alias("changed"))
