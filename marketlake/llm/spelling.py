"""Spelling variants: words one edit apart, joined on pivotal bigrams.

All bigrams have one order, rarest first.  A word's prefix is its three rarest
bigrams, its pivots are the two cheapest of them that do not overlap.  One edit cannot break both pivots, so of
two near words at least one has a pivot in the other's prefix, moved by one place
at most.  One edit also leaves one half of a word as it was; that half is part of the key under
which pivots and prefixes meet, so that words with a common bigram do not all meet each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.tables import stored

CELL_BITS = 16
PREFIX = 3
LEAST_LENGTH = 4


def cell(gram: str) -> int:
    return crc32(gram.encode()) & ((1 << CELL_BITS) - 1)


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many words hold each bigram, in a table of fixed size; bigrams that share a cell share its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                held.update({word[i : i + 2] for i in range(len(word) - 1)})
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for gram, times in held.items():
            cells[cell(gram)] += times
        some = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(cells[some])], ["cell", "times"])

    rows = words.select("word").mapInArrow(count, "cell int, times bigint").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[rows["cell"].to_numpy()] = rows["times"].to_numpy()
    return counts


def pivots(prefix: list[tuple[int, int]]) -> set[int]:
    """Places of the two cheapest bigrams that do not overlap, from ``(place, cost)`` in order of place.

    Going from left to right, the best pair that ends at a bigram adds the cheapest one
    that ended before it began.
    """
    best, pair = None, set()
    before: list[tuple[int, int]] = []
    for place, cost in prefix:
        free = [known for known in before if known[1] <= place - 2]
        if free and (best is None or free[-1][0] + cost < best):
            best, pair = free[-1][0] + cost, {free[-1][1], place}
        # ``before`` holds the places at which the cheapest bigram so far changes.
        if not before or cost < before[-1][0]:
            before.append((cost, place))
    return pair


def word_grams(words: DataFrame) -> DataFrame:
    """Each word with the bigrams of its prefix: text, place and whether it is a pivot."""
    counts = gram_counts(words)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, str]] = {}
        for batch in batches:
            grams = []
            for word in batch.column("word").to_pylist():
                order = []
                for i in range(len(word) - 1):
                    gram = word[i : i + 2]
                    if gram not in known:
                        known[gram] = (int(counts[cell(gram)]), gram)
                    order.append(known[gram])
                # Further places of the last bigram belong to the prefix too.
                last = sorted(order)[PREFIX - 1]
                prefix = [(i, rank) for i, rank in enumerate(order) if rank <= last]
                chosen = pivots([(i, rank[0]) for i, rank in prefix])
                grams.append([{"gram": rank[1], "place": i, "pivot": i in chosen} for i, rank in prefix])
            kind = pa.list_(pa.struct([("gram", pa.string()), ("place", pa.int32()), ("pivot", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(grams, kind)], ["word", "n", "grams"])

    return words.mapInArrow(choose, "word string, n bigint, grams array<struct<gram: string, place: int, pivot: boolean>>")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words one inserted, deleted or replaced character apart, each once: ``a, n_a, b, n_b``."""
    # A pair is keyed by its shorter length, which a word can have or exceed by one.
    length = F.length("word") - F.col("longer")
    half = F.floor(length / 2).cast("int")
    left, right = F.substring(F.col("word"), F.lit(1), half), F.right(F.col("word"), length - half)
    sides = F.array(F.xxhash64("gram.gram", length, F.lit(0), left), F.xxhash64("gram.gram", length, F.lit(1), right))
    grams = stored(word_grams(words), "grams").select("word", "n", F.explode("grams").alias("gram"))
    keyed = grams.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "word", "n", "longer", "gram.place", "gram.pivot", F.explode(sides).alias("key")
    )
    one = keyed.where("pivot").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("i"), F.col("longer").alias("k"))
    other = keyed.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("place").alias("j"), F.col("longer").alias("l"))
    met = one.join(other, "key").where("a != b and k + l < 2 and abs(i - j) <= 1").where(F.levenshtein("a", "b", 1) == 1)
    first = F.col("a") < F.col("b")
    pick = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return met.select(pick("a", "b").alias("a"), pick("n_a", "n_b").alias("n_a"), pick("b", "a").alias("b"), pick("n_b", "n_a").alias("n_b")).distinct()


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spellings of words by the frequent form that rare ones are one edit away from.

    Takes one row for each occurrence in ``word``; other columns and nulls are ignored.  Words of fewer than
    ``least_length`` characters (4 at least) or ``least_count`` occurrences take no part.  One row per word: ``word``, ``n``
    (occurrences), ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most frequent of them, the first in code-point
    order among equals, if it occurs at least ``ratio`` times as often; else null) and ``root`` (the last form
    reached from the word, itself if it has none).
    """
    counted = words.where(F.length("word") >= max(least_length, LEAST_LENGTH)).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counted = stored(counted, "words")
    pairs = near_words(counted)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n")),
    )).alias("p")).select("p.*")
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("top"))
    is_form = -F.col("top.less") >= ratio * F.col("n")
    formed = stored(counted.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("top.near")).alias("form"), F.when(is_form, -F.col("top.less")).alias("form_n"),
    ), "forms")

    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step at least multiplies the count by ``ratio``, so there are few; every round doubles the steps taken.
    while not roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        roots = stored(roots.join(roots.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
