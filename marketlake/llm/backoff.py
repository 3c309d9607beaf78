"""Stupid-backoff scores of documents under an n-gram model of the whole corpus.

Documents are taken in blocks, and each block's distinct n-grams are dealt by hash
to the partitions of one count table.  Those whose hashes start alike travel as one
row, which becomes a row per n-gram where it arrives: there they are summed to the
corpus's counts and joined to them.  What a block learns of its n-grams is then
looked up for every word and added up per document.  A common n-gram is one row per
block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.words import ngrams, pieces, spans, text_bytes, words

BLOCK_BYTES = 22 << 20
# Partitions of the count table for each block of documents: about a million n-grams in one.
PARTS = 6
BATCH_ROWS = 1 << 12
SCORED_TEXTS = 1 << 8
BYTES = pa.list_(pa.binary())


def packed_texts(texts: pa.Array) -> pa.Array:
    """Each text's bytes, compressed."""
    data, at = text_bytes(texts)
    codec = pa.Codec("zstd", compression_level=1)
    return pa.array([codec.compress(data[start:stop].tobytes(), asbytes=True) for start, stop in zip(at[:-1], at[1:])], pa.binary())


def unpacked_texts(table: pa.Table) -> pa.Array:
    """The texts of a table's ``packed`` column, whose lengths in bytes are in ``size``."""
    codec, sizes = pa.Codec("zstd"), table["size"].to_numpy()
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    data = bytearray(int(offsets[-1]))
    for text, size, at in zip(table["packed"], sizes.tolist(), offsets.tolist()):
        data[at : at + size] = codec.decompress(text.as_buffer(), size, asbytes=True)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))


def packed(values: np.ndarray) -> list[bytes]:
    """Whole numbers as eight byte strings, lowest bytes first, each compressed on its own; one of zeros is empty."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return [pa.compress(plane.tobytes(), "zstd", asbytes=True) if plane.any() else b"" for plane in planes]


def unpacked(planes: list[bytes], count: int) -> np.ndarray:
    """The ``count`` numbers that ``packed`` was given."""
    values = np.zeros((count, 8), np.uint8)
    for i, plane in enumerate(planes):
        if plane:
            values[:, i] = np.frombuffer(pa.decompress(plane, count, "zstd"), np.uint8)
    return values.view("<i8").ravel()


def packed_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block that learns something in this partition of the count table."""
    held = list(batches)
    if not held:
        return
    block, start, place, others = (np.concatenate([batch[c].to_numpy() for batch in held]) for c in ("block", "start", "place", "others"))
    at = start.view(np.uint16).astype(np.int64) << 32 | place
    order = np.lexsort((at, block))
    blocks, firsts = np.unique(block[order], return_index=True)
    split = np.split(order, firsts[1:])
    columns = [blocks, [len(own) for own in split], [packed(np.diff(at[own], prepend=0)) for own in split], [packed(others[own]) for own in split]]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), BYTES, BYTES))], ["block", "size", "steps", "others"])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct 64-bit values, where each value is among them, and how often it occurs.

    Like ``numpy.unique``, but each value's place stands in its lowest bits while sorting, which is much faster
    than sorting places; the few values that differ in those bits only are put right afterwards.
    """
    low = np.uint64((1 << len(values).bit_length()) - 1)
    placed = values & ~low
    placed |= np.arange(len(values), dtype=np.uint64)
    placed.sort()
    order = (placed & low).view(np.int64)
    ranked = values[order]
    wrong = np.flatnonzero(ranked[1:] < ranked[:-1])
    if len(wrong):
        tied = np.flatnonzero(np.isin(placed & ~low, placed[wrong] & ~low))
        order[tied] = order[tied][np.argsort(ranked[tied])]
        ranked = values[order]
    del placed
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.empty(len(values), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    first = np.flatnonzero(new)
    return ranked[first], at, np.diff(np.append(first, len(values)))


class BlockGrams:
    """All n-grams of up to ``order`` words in a block of documents, as places in one list of keys.

    Keys are grouped by the first 16 of their 64 bits, ``starts``; in each group the most frequent come first.
    """

    def __init__(self, texts: pa.Array, order: int):
        # Hashing takes many times a text's size for a moment, so it is done a megabyte at a time.
        found = [words(piece["text"], lower=True) for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        hashes = np.concatenate([np.empty(0, np.uint64), *(each.hashes for each in found)])
        self.bounds, count = np.append(0, np.cumsum(np.concatenate([np.empty(0, np.int64), *(np.diff(each.bounds) for each in found)]))).astype(np.int64), len(hashes)
        del found, texts
        since = np.arange(count, dtype=np.int32) - np.repeat(self.bounds[:-1].astype(np.int32), np.diff(self.bounds))
        self.usable, self.places, keys, counts, held = [], [], [], [], 0
        for n in range(1, order + 1):
            # Entry i is the n-gram that ends with word i.
            usable = since >= n - 1
            each, at, times = distinct(ngrams(hashes, n)[usable[n - 1 :]])
            place = np.zeros(count, np.int32)
            place[usable] = at + held
            self.usable.append(usable)
            self.places.append(place)
            keys.append(each)
            counts.append(times.astype(np.int32))
            held += len(each)
            del each, at, times
        del hashes, since
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        starts = (keys >> np.uint64(48)).astype(np.uint16)
        # Sixteen bits are sorted without comparing; counts beyond them stay in any order.
        sorting = np.lexsort(((65535 - np.minimum(counts, 65535)).astype(np.uint16), starts))
        self.keys, self.counts, self.starts = keys[sorting], counts[sorting], starts[sorting].astype(np.int32)
        now_at = np.empty(held + 1, np.int32)
        now_at[sorting] = np.arange(held)
        now_at[held] = 0
        for n, place in enumerate(self.places):
            self.places[n] = now_at[place]

    def rows(self, block: int) -> pa.Table:
        """One row for each group of keys, with the counts of those that occur more than once."""
        first, repeated = np.flatnonzero(np.diff(self.starts, prepend=-1)), self.counts > 1
        bounds = np.append(first, len(self.starts))
        middles, ends = (self.keys >> np.uint64(32)).astype(np.uint16).view(np.int16), self.keys.astype(np.uint32).view(np.int32)
        columns = [(bounds, middles), (bounds, ends), (np.append(0, np.cumsum(repeated))[bounds], self.counts[repeated])]
        lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(each)) for at, each in columns]
        return pa.table([pa.array(self.starts[first].astype(np.uint16).view(np.int16)), pa.repeat(pa.scalar(block, pa.int32()), len(first)), *lists], ["start", "block", "middles", "ends", "counts"])

    def totals(self, answers: pa.Table) -> np.ndarray:
        """The whole corpus's count of each n-gram, from what other blocks hold."""
        totals, first = self.counts.astype(np.int64), np.searchsorted(self.starts, np.arange(1 << 16))
        for size, steps, others in zip(*(answers[c].to_pylist() for c in ("size", "steps", "others"))):
            at = np.cumsum(unpacked(steps, size))
            totals[first[at >> 32] + (at & 0xFFFFFFFF)] += unpacked(others, size)
        return totals

    def scores(self, totals: np.ndarray, corpus_words: int, discount: float) -> np.ndarray:
        """Each document's log score, counting only what other documents hold."""
        out = [np.empty(0)]
        for first in range(0, len(self.bounds) - 1, SCORED_TEXTS):
            bounds = self.bounds[first : first + SCORED_TEXTS + 1]
            sizes, own_words = np.diff(bounds), slice(bounds[0], bounds[-1])
            text = np.repeat(np.arange(len(sizes)), sizes)
            rest = np.maximum(corpus_words - sizes, 1)[text]
            score, before = np.zeros(len(text)), None
            for usable, places in zip(self.usable, self.places):
                usable, places = usable[own_words], places[own_words]
                _, back, own = distinct((places[usable].astype(np.uint64) * np.uint64(len(sizes)) + text[usable].astype(np.uint64)) << np.uint64(24))
                count = np.zeros(len(text))
                count[usable] = totals[places[usable]] - own[back]
                if before is None:
                    score = np.log(np.maximum(count, 0.5) / rest)
                else:
                    context = np.maximum(np.concatenate([[1.0], before])[:-1], 1.0)
                    seen = np.log(np.maximum(count, 1.0) / np.maximum(context, count))
                    score = np.where(count > 0, seen, score + np.log(discount) * usable)
                before = count
            out.append(np.bincount(text, score, len(sizes)))
        return np.concatenate(out)


def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and words of each batch of texts."""
    for batch in batches:
        data, at = text_bytes(batch["text"])
        yield pa.RecordBatch.from_pydict({"bytes": [len(data)], "words": [int(spans(data, at)[2][-1])]})


def score_documents(documents: DataFrame, order: int = 3, discount: float = 0.4) -> DataFrame:
    """Score how predictable each document's words are from all other documents.

    Takes ``doc_id`` and ``text``, other columns are ignored.  Words are runs of
    anything but ASCII white space, A-Z lower-cased.  A word's score is its relative
    frequency after the previous ``order - 1`` words; where no other document has
    that n-gram, ``discount`` times the score with one word less; a word in no other
    document counts as seen half a time.  Returns one row per document: ``doc_id,
    n_words, log_score`` (the sum of natural logarithms) and ``perplexity`` (null
    without words).  Null and blank texts have no words and score 0.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.select("text").mapInArrow(sizes, "bytes bigint, words bigint").agg(F.sum("bytes"), F.sum("words")).first()
    blocks, corpus_words = max(1, -(-(size[0] or 0) // BLOCK_BYTES)), size[1] or 0
    # Rows without an id, or with the same one, are told apart by their texts.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")
    pack = F.arrow_udf(packed_texts, "binary")
    blocked = rows.select("doc_id", block, F.octet_length("text").alias("size"), pack("text").alias("packed")).repartition(blocks, "block")

    def deal(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = BlockGrams(unpacked_texts(pa.Table.from_batches(batches)), order)
        yield from grams.rows(key[0].as_py()).to_batches(BATCH_ROWS)

    def look_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams = BlockGrams(unpacked_texts(texts), order)
        scores = grams.scores(grams.totals(answers), corpus_words, discount)
        return pa.table({"doc_id": texts["doc_id"], "n_words": np.diff(grams.bounds).astype(np.int64), "log_score": scores})

    dealt = blocked.groupBy("block").applyInArrow(deal, "start smallint, block int, middles array<smallint>, ends array<int>, counts array<int>")
    grams = dealt.repartition(PARTS * blocks, "start").select("start", "block", "middles", "counts", F.posexplode("ends").alias("place", "end"))
    # Together these three take eight bytes, which Spark joins as one number.
    gram = ["start", "middle", "end"]
    own = F.coalesce(F.get("counts", "place"), F.lit(1)).cast("bigint").alias("own")
    grams = grams.select("start", F.get("middles", "place").alias("middle"), "end", "block", "place", own)
    # An n-gram of one block only has nothing to tell it.
    counts = grams.groupBy(gram).agg(F.sum("own").alias("total"), F.count("block").alias("blocks")).where("blocks > 1")
    answers = grams.join(counts.hint("shuffle_hash"), gram).select("block", "start", "place", (F.col("total") - F.col("own")).alias("others"))
    answers = answers.mapInArrow(packed_answers, "block int, size int, steps array<binary>, others array<binary>").repartition(blocks, "block")
    scored = blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(look_up, "doc_id bigint, n_words bigint, log_score double")
    return scored.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))
