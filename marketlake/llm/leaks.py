"""Passages of test items inside training documents, found with an FM-index of each training shard.

A shard is a run of documents in a task.  Its words become numbers, one for each
word that occurs in any test phrase and a common separator for all others; stretches between
separators that are too short for a phrase are left out.  The suffixes of what
remains are sorted, and the words before them are kept in a wavelet tree.  Backward
search then finds every phrase from its last word to its first, sampled suffix positions
say where it stands, and the spans of all phrases are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlake.llm.tables import stored
from marketlake.llm.words import hashed, ngrams, pieces, spans, text_bytes

SHARD_BYTES = 8 << 20
PHRASE_BYTES = 16 << 20
SAMPLE = 8
SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])

# A-Z become a-z, every other byte that is neither a-z, 0-9 nor part of a longer character becomes a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[48:58] = np.arange(48, 58)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class WordText:
    """The words of several texts as hashes; text ``i`` owns those from ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.at = text_bytes(texts)
        letters = _LETTERS[self.data]
        self.starts, self.ends, self.bounds = spans(letters, self.at)
        self.hashes = hashed(letters, self.starts, self.ends)


class Phrases:
    """The distinct windows of ``size`` words in test items, and which items hold each."""

    def __init__(self, ids: list[str | None], texts: pa.Array, size: int):
        found = WordText(texts)
        self.vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        windows: dict[bytes, tuple[np.ndarray, set[str]]] = {}
        for item, start, stop in zip(ids, found.bounds[:-1], found.bounds[1:]):
            for k in range(start, max(start + 1, stop - size + 1)) if stop > start else ():
                words = (numbers[k : min(k + size, stop)] + 1).astype(np.int32)
                windows.setdefault(words.tobytes(), (words, set()))[1].update([item] if item is not None else [])
        self.items = [sorted(items) for _, items in windows.values()]
        self.lengths = np.array([len(words) for words, _ in windows.values()], np.int64)
        # Column j holds the j-th word from the end.
        self.words = np.zeros((len(windows), size), np.int32)
        for i, (words, _) in enumerate(windows.values()):
            self.words[i, : len(words)] = words[::-1]


class FmIndex:
    """Backward search and locating in a sequence of numbers in which 0 separates stretches and stands at both ends."""

    def __init__(self, text: np.ndarray, numbers: int):
        order = self._suffixes(text)
        before = text[order - 1]
        self.bits = max(1, int(numbers).bit_length())
        self.ones, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            is_one = (before >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(is_one, dtype=np.int32)]))
            self.zeros.append(len(text) - int(self.ones[-1][-1]))
            before = np.concatenate([before[~is_one], before[is_one]])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=numbers + 1))])
        every = np.arange(numbers + 1)
        self.shift = self.first[:-1] - self._descend(every, np.zeros(numbers + 1, np.int64))
        self.sampled = (order % SAMPLE == 0) | (text[order - 1] == 0)
        self.rank = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Starts of all suffixes in order, by sorting on twice as many numbers each time; each separator is unlike any other."""
        breaks = text == 0
        rank = np.where(breaks, np.cumsum(breaks) - 1, text.astype(np.int64) + np.count_nonzero(breaks))
        step = 1
        while True:
            after = np.zeros(len(text), np.int64)
            after[:-step] = rank[step:]
            keys = rank * (len(text) + int(rank.max()) + 1) + after
            order = np.argsort(keys)
            keys = keys[order]
            rank = np.empty(len(text), np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
            if rank[order[-1]] == len(text) - 1 or step >= len(text):
                return order
            step *= 2

    def _descend(self, numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where ``rows`` lead in the wavelet tree on the way of each number."""
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            up = ones[rows]
            rows = np.where(numbers >> (self.bits - 1 - level) & 1, zeros + up, rows - up)
        return rows

    def back(self, numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that start one word earlier, with ``numbers``."""
        return self.shift[numbers] + self._descend(numbers, rows)

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: phrase number and position."""
        which, last = np.arange(len(phrases.words)), phrases.words[:, 0]
        low, high = self.first[last], self.first[last + 1]
        for k in range(1, phrases.words.shape[1]):
            some = low < high
            which, low, high = which[some], low[some], high[some]
            longer = np.flatnonzero(phrases.lengths[which] > k)
            numbers = phrases.words[which[longer], k]
            low[longer], high[longer] = self.back(numbers, low[longer]), self.back(numbers, high[longer])
        counts = np.maximum(high - low, 0)
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to a sampled one."""
        steps, todo, now = np.zeros(len(rows), np.int64), np.arange(len(rows)), rows
        found = np.empty(len(rows), np.int64)
        while len(todo):
            known = self.sampled[now]
            found[todo[known]] = self.positions[self.rank[now[known]]] + steps[todo[known]]
            todo, now = todo[~known], now[~known]
            steps[todo] += 1
            now = self.back(self._before(now), now)
        return found

    def _before(self, rows: np.ndarray) -> np.ndarray:
        numbers = np.zeros(len(rows), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            up = ones[rows]
            one = ones[rows + 1] > up
            numbers = numbers * 2 + one
            rows = np.where(one, zeros + up, rows - up)
        return numbers


def occurrences(found: WordText, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first word of every occurrence in a shard's documents."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(phrases.lengths) or not len(found.hashes):
        return none
    at = np.minimum(np.searchsorted(phrases.vocabulary, found.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == found.hashes
    first = known.copy()
    first[1:] &= ~known[:-1]
    borders = found.bounds[:-1][found.bounds[:-1] < len(known)]
    first[borders] = known[borders]
    stretch = np.cumsum(first)[known] - 1
    if not len(stretch):
        return none
    kept = np.bincount(stretch)[stretch] >= phrases.lengths.min()
    words = np.flatnonzero(known)[kept]
    if not len(words):
        return none
    # One separator goes before each stretch, and one after the last.
    place = np.arange(len(words)) + np.unique(stretch[kept], return_inverse=True)[1] + 1
    text, origin = np.zeros(place[-1] + 2, np.int32), np.zeros(place[-1] + 2, np.int64)
    text[place], origin[place] = at[words] + 1, words
    which, position = FmIndex(text, len(phrases.vocabulary)).search(phrases)
    return which, origin[position]


def shard_leaks(batch: pa.RecordBatch, phrases: Phrases) -> dict[str, pa.Array]:
    """For each document its words, those hit by any phrase, the merged spans in characters, and the items."""
    found = WordText(batch.column("text"))
    which, first = occurrences(found, phrases)
    chars = np.concatenate([[0], np.cumsum(found.data & 0xC0 != 0x80)])
    begins, base = chars[found.starts], chars[found.at]
    edges = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + phrases.lengths[which], -1)
    items = [set(held or ()) for held in batch.column("items").to_pylist()]
    for row, held in enumerate(batch.column("spans").to_pylist()):
        for span in held or ():
            start, stop = np.searchsorted(begins, [base[row] + span["start"], base[row] + span["stop"]])
            edges[start] += 1
            edges[stop] -= 1
    hit = np.cumsum(edges[:-1]) > 0
    count = np.concatenate([[0], np.cumsum(hit)])[found.bounds]
    pairs = np.unique((np.searchsorted(found.bounds, first, "right") - 1) * max(1, len(phrases.items)) + which)
    for row, phrase in zip(*np.divmod(pairs, max(1, len(phrases.items)))):
        items[row].update(phrases.items[phrase])
    merged: list[list[dict]] = []
    for row, (start, stop) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
        if count[row] == count[row + 1]:
            merged.append([])
            continue
        turns = np.flatnonzero(np.diff(hit[start:stop].astype(np.int8), prepend=0, append=0))
        begin, end = begins[start + turns[::2]] - base[row], chars[found.ends[start + turns[1::2] - 1]] - base[row]
        merged.append([{"start": s, "stop": e} for s, e in zip(begin.tolist(), end.tolist())])
    return {
        "n_words": pa.array(np.diff(found.bounds), pa.int64()), "n_hit": pa.array(np.diff(count), pa.int64()),
        "items": pa.array([sorted(i) for i in items], pa.list_(pa.string())), "spans": pa.array(merged, pa.list_(SPAN)),
    }


def find_leaks(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Find the passages of ``benchmark`` that documents contain.

    ``documents`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are ignored.  Words are runs of
    a-z, 0-9 and non-ASCII characters, A-Z lower-cased.  A phrase is any ``size`` words in a row of an
    item, or all words of a shorter one.  One row per document: ``doc_id, n_words, n_hit`` (words inside any
    phrase), ``items`` (sorted ids of items with a phrase in it) and ``spans`` (what to remove, as start and
    stop characters, merged where they touch).

    Null and blank texts have no words, items without words find nothing, and items without an id
    count as hits without being listed.  Test items go to the tasks in blocks of ``PHRASE_BYTES`` of
    text, one pass over the documents for each.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PHRASE_BYTES))
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = documents.select("doc_id", "text", F.array().cast("array<string>").alias("items"), F.array().cast("array<struct<start: int, stop: int>>").alias("spans"))
    kind = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: int, stop: int>>"
    for number in range(blocks):
        rows = items.where(block == number).toArrow()
        phrases, last = Phrases(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), size), number == blocks - 1

        def search(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases, last: bool = last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, "text", SHARD_BYTES):
                    columns = {"doc_id": piece.column("doc_id")} | shard_leaks(piece, phrases)
                    yield pa.RecordBatch.from_pydict(columns if last else columns | {"text": piece.column("text")})

        found = found.mapInArrow(search, kind if last else f"{kind}, text string")
        if not last:
            found = stored(found, "leaks")
    return found
