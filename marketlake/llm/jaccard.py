"""Near-duplicate documents by exact Jaccard similarity of word n-gram sets.

A grouped prefix join.  Every document's shingles are put in one global order,
rarest first; two sets that are similar enough must share ``COMMON`` shingles
within a short prefix.  Documents with the same size and prefix form one group, so only
group pairs are generated and filtered, and their members are expanded and
compared exactly.

A large family of near copies would still give all pairs of its members, so the
join works in two passes.  First every group meets only the leading group of
each shingle in its prefix, which joins most of a family with a linear number of
comparisons.  Then exactly the pairs that are still in different components are
compared, so that no link between two components can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from marketlake.llm.components import components
from marketlake.llm.tables import stored
from marketlake.llm.words import ngrams, pieces, words

CELL_BITS = 20
PART_CELLS = 1 << 16
COMMON = 3
WANTED_BITS = 25
PROFILE = "doc_id bigint, n_shingles bigint, set_id binary, group_id bigint, prefix array<int>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text shorter than ``size`` words is one shingle."""
    found = words(texts, lower=True)
    runs = ngrams(found.hashes, size)
    for start, stop in zip(found.bounds[:-1], found.bounds[1:]):
        if stop - start >= size:
            yield np.unique(runs[start : stop - size + 1])
        elif stop > start:
            yield ngrams(found.hashes[start:stop], int(stop - start))
        else:
            yield runs[:0]


def shingle_popularity(documents: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each shingle, counted over all documents in a table of fixed size.

    Shingles share cells by hash, so a count may be too high, never too low.  It
    only orders shingles; the order affects speed and not the result.
    """

    def count(batches):
        cells = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for piece in pieces(batch, "text"):
                held = np.concatenate([*shingle_sets(piece.column("text"), size), np.empty(0, np.uint64)])
                cells += np.bincount((held >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells)).astype(np.uint32)
        parts = cells.reshape(-1, PART_CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PART_CELLS, np.uint64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        low = np.minimum(total, 0xFFFFFFFF).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([low.tobytes()])], ["part", "counts"])

    schema = "part int, counts binary"
    parts = documents.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    cells = np.zeros((1 << CELL_BITS) // PART_CELLS * PART_CELLS, np.uint32).reshape(-1, PART_CELLS)
    for row in parts:
        cells[row.part] = np.frombuffer(row.counts, np.uint32)
    return cells.reshape(-1)


def set_id(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def profiles(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: its set's size and digest, and the prefix that any similar set must meet."""
    popularity = shingle_popularity(documents, size)

    def profile(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                sizes, sets, groups, prefixes = [], [], [], []
                for held in shingle_sets(piece.column("text"), size):
                    n = len(held)
                    least = -(-percent * n // 100)
                    reach = n - least + min(COMMON, least)
                    order = np.argsort(popularity[(held >> np.uint64(64 - CELL_BITS)).astype(np.int64)], kind="stable")
                    prefix = held[order[:reach]]
                    sizes.append(n)
                    sets.append(set_id(held) if n else None)
                    groups.append(int.from_bytes(blake2b(prefix.tobytes(), digest_size=8, key=str(n).encode()).digest(), "little", signed=True))
                    prefixes.append((prefix & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id").cast(pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(sets, pa.binary()),
                        pa.array(groups, pa.int64()),
                        pa.array(prefixes, pa.list_(pa.int32())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "group_id", "prefix"],
                )

    return stored(documents.select("doc_id", "text").mapInArrow(profile, PROFILE), "profiles")


def _sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of the documents in ``wanted(doc_id)``, and of few others.

    The ids go out as a bitmap of hashes, whose size is fixed, so that no text is moved.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(1 << WANTED_BITS))
    marks = wanted.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()
    parts = {row.bucket: np.frombuffer(row.bits, np.uint8) for row in marks}
    width = 4096
    bitmap = np.zeros(((1 << WANTED_BITS) // (8 * width) + 2, width), np.uint8)
    for bucket, bits in parts.items():
        bitmap[bucket] = bits

    def build(batches):
        for batch in batches:
            at = batch.column("at").to_numpy()
            marked = bitmap[batch.column("bucket").to_numpy(), at >> 3] >> (at & 7).astype(np.uint8) & 1
            for piece in pieces(batch.filter(pa.array(marked.astype(bool))), "text"):
                held = list(shingle_sets(piece.column("text"), size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id(s) for s in held], pa.binary()), pa.array([s.view(np.int64) for s in held], pa.list_(pa.int64()))],
                    ["set_id", "shingles"],
                )

    rows = documents.where("doc_id is not null").select("text", F.bitmap_bucket_number(cell).alias("bucket"), F.bitmap_bit_position(cell).alias("at"))
    return stored(rows.mapInArrow(build, "set_id binary, shingles array<bigint>"), "shingles")


def _linked(documents: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose sets are similar enough, compared in full."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    sets = _sets(documents, classes.join(ends, "set_id").select("doc_id"), size).join(ends, "set_id", "left_semi").dropDuplicates(["set_id"])
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return stored(pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * union).select("a", "b"), "links")


def _may_link(percent: int):
    """Whether two groups that share a prefix shingle can be similar enough.

    ``n, m`` are their set sizes, ``i, j`` the shingle's places and ``r, q`` how many
    earlier ones could be shared at all.
    """
    room = F.least("r", "q") + F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))
    return (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & ((100 + percent) * room >= percent * (F.col("n") + F.col("m")))


def _candidates(meetings: DataFrame, percent: int) -> DataFrame:
    """Group pairs ``(g, h)`` that may hold a link, from one row for each prefix shingle they share.

    A link shares ``COMMON`` shingles within the prefixes, or all if the sets are smaller.
    """
    met = meetings.groupBy("g", "h").agg(F.count("*").alias("common"), F.min("n").alias("n"), F.min("m").alias("m"))
    return met.where(F.col("common") >= F.least(F.lit(COMMON), F.ceil(percent * F.least("n", "m") / 100))).select("g", "h")


def _first_may_link(percent: int):
    """Whether two similar enough groups can have this shingle as the first that they share.

    All that they share then lies at or behind it in both orders.
    """
    room = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))
    return (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & ((100 + percent) * room >= percent * (F.col("n") + F.col("m")))


def _with_common(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Those of the group pairs ``(g, h, n, m)`` whose prefixes share as many shingles as a link needs."""
    ends = pairs.select(F.col("g").alias("group_id")).union(pairs.select("h")).distinct()
    # Both ends of the pairs look up the same prefixes, which are gathered once.
    held = stored(entries.join(ends, "group_id", "left_semi").groupBy("group_id").agg(F.collect_list("shingle").alias("held")), "prefixes")
    both = pairs.join(held.toDF("g", "of_g"), "g").join(held.toDF("h", "of_h"), "h")
    # Shingles are shortened hashes, so one may stand twice in a prefix; this counts it as often.
    common = F.size("of_g") - F.size(F.array_except("of_g", "of_h"))
    return both.where(common >= F.least(F.lit(COMMON), F.ceil(percent * F.least("n", "m") / 100))).select("g", "h")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` in a hundred.

    Takes ``doc_id`` and ``text``, other columns are ignored.  Text is split at
    ASCII white space with A-Z lower-cased; the set holds its distinct runs of
    ``size`` words, or the whole sequence if it is shorter.  Returns one row per
    input row: ``doc_id, n_shingles, component_id``, the latter being the smallest
    ``doc_id`` reachable over links.  Null and blank texts have an empty set and
    link with nothing.  Rows without ``doc_id`` take no part and have no component.
    """
    # Ids are hashed later on, and the hash of a number depends on its type.
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    profile = profiles(documents, size, percent)
    classes = stored(
        profile.where("doc_id is not null and set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("group_id").alias("group_id")),
        "classes",
    )
    groups = classes.groupBy("group_id").agg(F.min("set_id").alias("head"), F.min("doc_id").alias("doc_id"))
    prefixes = profile.select("doc_id", "group_id", "n_shingles", "prefix").join(groups.select("group_id", "doc_id"), ["group_id", "doc_id"], "left_semi")
    entries = prefixes.dropDuplicates(["group_id"]).select("group_id", "n_shingles", F.posexplode("prefix").alias("pos", "shingle"))
    leaders = entries.groupBy("shingle").agg(F.min(F.struct("pos", "n_shingles", "group_id")).alias("lead"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    # ``before`` counts the shingles at lower places that any other group has in its prefix.
    place = Window.partitionBy("group_id").orderBy("pos")
    shared = stored(entries.join(leaders, "shingle").withColumn("before", F.row_number().over(place) - 1), "entries")

    head = groups.select("group_id", "head")
    to_lead = shared.where("group_id != lead.group_id").selectExpr(
        "group_id g", "n_shingles n", "pos i", "before r", "lead.group_id h", "lead.n_shingles m", "lead.pos j", "before q"
    )
    to_lead = _candidates(to_lead.where(_may_link(percent)), percent).join(head.toDF("g", "a"), "g").join(head.toDF("h", "b"), "h").select("a", "b")
    in_group = classes.join(head, "group_id").where("set_id != head").select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    links = _linked(documents, classes, to_lead.union(in_group), size, percent)
    roots = components(links)

    placed = classes.join(roots.toDF("set_id", "root"), "set_id", "left").select("group_id", "set_id", F.coalesce("root", "set_id").alias("root"))
    placed = stored(placed, "placed")
    spread = placed.groupBy("group_id").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    # Behind these places no shingle is the first that two similar groups share.
    entry = shared.where(100 * (F.col("n_shingles") - F.col("pos")) >= percent * F.col("n_shingles")).join(spread, "group_id").select("shingle", "pos", "n_shingles", "group_id", "low", "high")
    mixed = entry.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l != h").select("shingle")
    entry = entry.join(mixed, "shingle", "left_semi")
    x, y = entry.toDF("shingle", "i", "n", "g", "low", "high"), entry.toDF("shingle", "j", "m", "h", "low_h", "high_h")
    apart = F.expr("g < h and not (low = high and low_h = high_h and low = low_h)")
    meetings = x.join(y, "shingle").where(apart & _first_may_link(percent)).select("g", "h", "n", "m").distinct()
    apart_groups = _with_common(stored(meetings, "meetings"), shared, percent)
    apart_groups = apart_groups.union(spread.where("low != high").select("group_id", "group_id"))
    left, right = placed.toDF("g", "a", "root_a"), placed.toDF("h", "b", "root_b")
    late = _linked(documents, classes, apart_groups.join(left, "g").join(right, "h").where("root_a != root_b").select("a", "b"), size, percent)
    if not late.isEmpty():
        roots = components(links.union(late))

    rooted = classes.select("set_id", "doc_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    rooted = stored(rooted.select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root")), "rooted")
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = rooted.join(least, "root").select("set_id", "component_id")
    out = profile.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"))
