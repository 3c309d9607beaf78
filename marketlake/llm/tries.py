"""Prefix trie of conversations: who shares which first turns, and what storing them once saves.

The trie is built by halving heights.  Every sequence of turns is cut at half the
height of its tree; the cut prefix gets a name, which becomes the root of a lower
tree for the turns below it, while those above stay in the upper tree.  All trees of one
height are cut together, so the steps grow with the logarithm of the deepest
conversation.  Names are the exclusive-or of digests that hold a turn's depth, role and text, in
two independent 64-bit halves; equal names mean equal prefixes.

Totals go the other way.  The sum over each lower tree is grafted onto the nodes
of the upper tree on the way to its root; since two nodes are parted by exactly one
cut, everything below a node is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.llm.tables import stored

NAME = "struct<a: bigint, b: bigint>"
ID_BITS = 16


def placed_turns(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Each conversation's turns as digests with their depth, after a row of depth 0 for the root."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("is_turn"), "turn", F.length(text).cast("bigint").alias("size"),
        F.xxhash64(F.lit(0), role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"),
    )
    roots = members.where("conv_id is not null").select("conv_id").distinct().selectExpr(
        "conv_id", "0 is_turn", "null turn", "0L size", "0L x", "0L y"
    )
    talk = Window.partitionBy("conv_id")
    place = F.row_number().over(talk.orderBy("is_turn", F.col("turn").asc_nulls_first(), "x", "y")) - 1
    placed = said.unionByName(roots).select("conv_id", "size", "x", "y", place.alias("depth"), (F.count("*").over(talk) - 1).alias("length"))
    a, b = (F.when(F.col("depth") > 0, F.xxhash64(*c)).otherwise(0) for c in (("depth", "x", "y"), ("y", "x", "depth")))
    return stored(placed.select("conv_id", "depth", "length", "size", a.alias("a"), b.alias("b")), "turns")


def named_prefixes(placed: DataFrame, bits: int) -> DataFrame:
    """Name every prefix by cutting trees of height ``2 ** bits`` in half until each holds one depth.

    ``cuts`` lists the roots of the lower trees that hold the prefix, its own name last.
    """
    named = placed.select("*", F.lit(None).cast(NAME).alias("name"), F.array().cast(f"array<{NAME}>").alias("cuts"))
    named = named.withColumn("name", F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")))
    for bit in reversed(range(bits)):
        tree = Window.partitionBy("conv_id", F.shiftright("depth", bit + 1))
        place, half = F.col("depth").bitwiseAND((2 << bit) - 1), 1 << bit
        upper = {c: F.bit_xor(F.when(place.between(1, half), F.col(c))).over(tree) for c in "ab"}
        cut = F.struct(*[F.col("name")[c].bitwiseXOR(upper[c]).alias(c) for c in "ab"])
        named = named.withColumn("cut", cut).withColumns({
            "name": F.when(place >= half, F.col("cut")).otherwise(F.col("name")),
            "cuts": F.when(place >= half, F.concat("cuts", F.array("cut"))).otherwise(F.col("cuts")),
        }).drop("cut")
    before = F.struct(*[F.col("name")[c].bitwiseXOR(F.col(c)).alias(c) for c in "ab"])
    return named.select("conv_id", "depth", "length", "size", "name", F.when(F.col("depth") > 0, before).alias("parent"), "cuts")


def lower_roots(bits: int) -> Column:
    """The depths at which lower trees hang below a node in the upper one, for every height."""
    depth = F.col("depth")
    below = [F.when(depth.bitwiseAND(1 << k) == 0, F.shiftleft(F.shiftright(depth, k) + 1, k)) for k in range(bits)]
    return F.filter(F.array(*below), lambda d: d <= F.col("length"))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each name's ascending ids, comma-joined.

    Ids are joined in ranges first; one task then reads a name's ranges in order
    without holding them together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
                if name == now:
                    state.update(b",")
                else:
                    if now is not None:
                        done.append((now, state.hexdigest()))
                    now, state = name, sha256()
                state.update(ids.encode())
            yield rows(done)
        yield rows([(now, state.hexdigest())] if now is not None else [])

    def rows(done: list[tuple[dict, str]]) -> pa.RecordBatch:
        names = pa.array([n for n, _ in done], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.RecordBatch.from_arrays([names, pa.array([d for _, d in done], pa.string())], ["name", "ends_sha256"])

    ranges = ends.groupBy("name", F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return ranges.repartition("name").sortWithinPartitions("name", "part").mapInArrow(digest, f"name {NAME}, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns, with its conversations and the totals below it.

    ``turns`` has ``conv_id, turn, role, text``, other columns are ignored.  Turns are ordered by
    ``turn``, null first; equal ones in a fixed order that their content decides.  A null role or text counts as empty,
    rows without ``conv_id`` take no part.  ``members(conv_id)`` lists the conversations, those without
    turns included; by default they are those in ``turns``.  Repeated turns stay repeated.

    One row per node: ``conv_id`` (its smallest conversation), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_tokens`` (characters saved in its subtree by storing shared turns once) and ``ends_sha256``
    (digest of the conversations that end there).  No conversations give no rows.
    """
    placed = placed_turns(turns, turns if members is None else members)
    bits = int(placed.agg(F.max("depth")).first()[0] or 0).bit_length()
    path = stored(named_prefixes(placed, bits), "prefixes")

    nodes = path.groupBy("name", "parent", "cuts", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(F.col("depth") < F.col("length")).alias("going_on")
    )
    nodes = stored(nodes.selectExpr("*", "if(going_on = 0, 1L, 0L) leaves", "(n_convs - 1) * size saved"), "nodes")

    # Any node is in the tree below itself, so a tree's smallest conversation and depth are its root's.
    lower = nodes.select(F.explode("cuts").alias("name"), "conv_id", "depth", "leaves", "saved").groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("below"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    upper = path.select("name", "conv_id", "depth", F.explode(lower_roots(bits)).alias("below")) if bits else None
    result = nodes.withColumnsRenamed({"leaves": "n_leaves", "saved": "saved_tokens"}).withColumn("n_children", F.lit(0).cast("bigint"))
    if upper is not None:
        grafted = upper.join(lower.drop("name"), ["conv_id", "below"]).groupBy("name").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.count_if(F.col("below") == F.col("depth") + 1).alias("children")
        )
        result = result.join(grafted, "name", "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
            "n_children": F.coalesce("children", F.lit(0)),
        })
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = id_digests(path.where("depth = length").select("name", "conv_id"))
    return result.join(parents, "parent", "left").join(ends, "name", "left").select(
        "conv_id", F.col("depth").cast("bigint"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
