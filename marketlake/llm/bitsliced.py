"""Exact highest inner products by a bit-sliced index.

A block of rows is stored as bitmaps: one per dimension and bit of its upper
bits.  A query adds the slices that its own bits select with bitmap full adders,
64 rows to a machine word, and reads the k-th highest sum from the most
significant slice downward.  The lower bits left out shift a sum by a known
amount at most; rows within it of the k-th are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
SLICES = 6


class BitSlicedIndex:
    """Upper-bit slices of an integer matrix with one row per vector."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        low, high = rows.min(axis=0, initial=0), rows.max(axis=0, initial=0)
        self.cut = max(0, int((high - low).max(initial=0)).bit_length() - SLICES)
        upper = (rows - low) >> self.cut
        self.bits = max(1, int(upper.max(initial=0)).bit_length())
        padded = np.zeros((rows.shape[1], -(-len(rows) // 64) * 64), np.int64)
        padded[:, : len(rows)] = upper.T
        planes = [np.packbits((padded >> b & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for b in range(self.bits)]
        straight = np.stack(planes, axis=1)
        # The second half holds complements, for a query's negative components.
        self.slices = np.stack([straight, ~straight])
        everyone = np.zeros(padded.shape[1], np.uint8)
        everyone[: len(rows)] = 1
        self.everyone = np.packbits(everyone, bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of the sum of ``|q|`` times the upper bits."""
        size = np.abs(query)
        places: list[list[np.ndarray]] = [[] for _ in range(int(size.max(initial=0)).bit_length() + self.bits + len(query).bit_length() + 1)]
        for j in range(int(size.max(initial=0)).bit_length()):
            chosen = np.flatnonzero(size >> j & 1)
            picked = self.slices[(query[chosen] < 0).astype(int), chosen]
            for b in range(self.bits):
                places[j + b].append(picked[:, b])
        out = []
        for place, found in enumerate(places):
            held = np.concatenate(found) if found else np.zeros((1, len(self.everyone)), np.uint64)
            while len(held) > 1:
                third = len(held) // 3
                if third:
                    a, b, c = held[:third], held[third : 2 * third], held[2 * third : 3 * third]
                    odd = a ^ b
                    carry, held = (a & b) | (odd & c), np.concatenate([odd ^ c, held[3 * third :]])
                else:
                    carry, held = held[:1] & held[1:], held[:1] ^ held[1:]
                if place + 1 < len(places):
                    places[place + 1].append(carry)
            out.append(held[0])
        return out

    def top(self, query: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
        """Places of all rows that can be among the ``k`` with the highest product; ``own`` marks rows left out."""
        able = self.everyone.copy()
        for place in own:
            able[place >> 6] &= ~(np.uint64(1) << np.uint64(place & 63))
        slices = self.sums(query)
        tied, above, least = able, 0, 0
        for p in range(len(slices) - 1, -1, -1):
            ones = tied & slices[p]
            count = int(np.bitwise_count(ones).sum())
            if above + count >= k:
                tied, least = ones, least | 1 << p
            else:
                above, tied = above + count, tied & ~slices[p]
        slack = (((1 << self.cut) - 1) * int(np.abs(query).sum()) >> self.cut) + 1
        least = max(0, least - slack)
        more, equal = np.zeros_like(able), able
        for p in range(len(slices) - 1, -1, -1):
            if least >> p & 1:
                equal = equal & slices[p]
            else:
                more, equal = more | (equal & slices[p]), equal & ~slices[p]
        return np.flatnonzero(np.unpackbits((more | equal).view(np.uint8), bitorder="little"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both hold ``id bigint`` and ``parts array<bigint>``; a row is no match for a query
    with its id.  Returns ``query_id, rank, id, score``, ties going to the smaller id,
    with fewer rows where fewer candidates exist.  A shorter vector counts as filled
    up with zeros; null vectors take no part.  Rows equal in id are one vector.

    Blocks of rows meet blocks of queries; each pair is one task's work, and sends
    ``k`` rows per query to the final ranking.
    """
    vectors = vectors.where("id is not null and parts is not null").dropDuplicates(["id"])
    queries = queries.where("id is not null and parts is not null").dropDuplicates(["id"])
    rows, asked = vectors.count(), queries.count()
    blocks, asks = max(1, -(-rows // BLOCK_ROWS)), max(1, -(-asked // QUERY_ROWS))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if left.num_rows and right.num_rows:
            width = max(max(t["parts"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (left, right)), 1)
            ids, index = left["id"].to_numpy(), BitSlicedIndex(_matrix(left["parts"], width))
            order = np.argsort(ids)
            for query_id, query in zip(right["id"].to_pylist(), _matrix(right["parts"], width)):
                own = order[slice(*(np.searchsorted(ids, query_id, side, order) for side in ("left", "right")))]
                places = index.top(query, k, own)
                scores = index.rows[places] @ query
                best = np.lexsort([ids[places], -scores])[:k]
                found += [(query_id, int(i), int(s)) for i, s in zip(ids[places[best]], scores[best])]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.int64())})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "parts", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(asks).alias("ask"))
    right = queries.select("id", "parts", F.pmod(F.xxhash64("id"), F.lit(asks)).cast("int").alias("ask"), every(blocks).alias("block"))
    met = left.groupBy("block", "ask").cogroup(right.groupBy("block", "ask")).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
