"""Byte-pair encoding and decoding with word ends.

The merge loop keeps the ranks of all adjacent symbol pairs of a word in a
segment tree.  Its root names the lowest rank, leftmost first; a merge changes
three leaves and costs logarithmic time, so that even a text without any space
is encoded whole.
"""

from __future__ import annotations

import gc
import json
import unicodedata
from functools import lru_cache
from itertools import chain
from threading import Timer

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from marketlake.llm.words import pieces

CACHED_WORDS = 1 << 18
CACHED_LENGTH = 64
NONE = 1 << 62
IDLE_SECONDS = 3


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself if visible Latin-1, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordBpe:
    """A lower-casing BPE vocabulary with word ends, as read from a tokenizer's JSON text.

    The text must describe normalisation to NFC, single spaces and lower case, a
    split pattern, byte letters and a merge list; other kinds raise ValueError.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("only lower-casing BPE with word ends is supported")
        self.split = regex.compile(split[0]["pattern"]["Regex"])
        self.end, vocab = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        letters = byte_letters()
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.last = [vocab[letters[b] + self.end] for b in range(256)]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.merged, self.known = lru_cache(CACHED_WORDS)(self.merge), lru_cache(CACHED_WORDS)(self.run)

    def merge(self, word: str) -> tuple[int, ...]:
        """The ids of one word."""
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        count, merges = len(symbols), self.merges
        if count == 1:
            return (symbols[0],)
        width = 1 << (count - 2).bit_length()
        # A leaf holds rank * width + place, so that equal ranks order from the left.
        tree = [NONE] * (2 * width)
        for i in range(count - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                tree[width + i] = found[0] * width + i
        for i in range(width - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))

        def put(place: int, value: int) -> None:
            at = width + place
            tree[at] = value
            while at > 1:
                other = tree[at ^ 1]
                value = value if value < other else other
                at >>= 1
                if tree[at] == value:
                    return
                tree[at] = value

        while (best := tree[1]) != NONE:
            left = best % width
            right = after[left]
            symbols[left] = merges[symbols[left], symbols[right]][1]
            symbols[right] = -1
            after[left] = next_ = after[right]
            if right < count - 1:
                put(right, NONE)
            if next_ < count:
                before[next_] = left
                found = merges.get((symbols[left], symbols[next_]))
                put(left, found[0] * width + left if found else NONE)
            else:
                put(left, NONE)
            if (previous := before[left]) >= 0:
                found = merges.get((symbols[previous], symbols[left]))
                put(previous, found[0] * width + previous if found else NONE)
        return tuple(s for s in symbols if s >= 0)

    def run(self, run: str) -> tuple[int, ...]:
        """The ids of a run of text: its words, numbers and signs one after another."""
        return tuple(chain.from_iterable([self.merged(w) if len(w) <= CACHED_LENGTH else self.merge(w) for w in self.split.findall(run)]))

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; the strings of special tokens in it give their ids."""
        if self.special_split and any(s in text for s in self.special):
            parts = self.special_split.split(text)
            return [i for part in parts for i in ([self.special[part]] if part in self.special else self.encode(part))]
        # Each character is lowered by itself: a capital sigma never turns into its word-final form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # No token crosses white space, so runs between spaces can be encoded, and remembered, by themselves.
        known, whole = self.known, self.run
        return list(chain.from_iterable([known(r) if len(r) <= CACHED_LENGTH else whole(r) for r in text.replace("\n", " ").split(" ") if r]))

    def decode(self, ids: list[int]) -> str:
        """The tokens, word-end marks included, with a space between; unknown ids are left out."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids if i in tokens])


@lru_cache(1)
def vocabulary(definition: str) -> WordBpe:
    """The vocabulary with the words it remembers, kept by a Python worker from one task to the next."""
    return WordBpe(definition)


def forget() -> None:
    """Give the vocabulary's memory back; it is over a hundred megabytes once words are remembered."""
    vocabulary.cache_clear()
    gc.collect()


class Idle:
    """Forgets the vocabulary when a worker has had no task for a while, since workers outlive their stage."""

    timer: Timer | None = None

    @classmethod
    def over(cls) -> None:
        if cls.timer:
            cls.timer.cancel()

    @classmethod
    def begins(cls) -> None:
        cls.over()
        cls.timer = Timer(IDLE_SECONDS, forget)
        cls.timer.daemon = True
        cls.timer.start()


def encode(documents: DataFrame, definition: str) -> DataFrame:
    """Encode every whole ``text`` and decode the ids again.

    Returns one row per document: ``doc_id, ids array<int>, decoded``.  Null and
    blank texts give no ids and an empty text; other columns are ignored.
    """

    def run(batches):
        Idle.over()
        bpe = vocabulary(definition)
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids = [bpe.encode(text) if text else [] for text in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").cast(pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array([bpe.decode(i) for i in ids], pa.string())],
                    ["doc_id", "ids", "decoded"],
                )
        Idle.begins()

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def digest(ids: Column) -> Column:
    """Lower-case hex SHA-256 of decimal ids joined by single spaces."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
