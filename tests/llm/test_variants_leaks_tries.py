"""Spelling variants, benchmark leaks and the conversation trie against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from marketlake.llm import leaks, queries, spelling, tries


def digest(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


# ---- spelling variants ----

def near(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_words(seed: int) -> list[str | None]:
    """Words of few letters with their misspellings, so that bigrams repeat and edits fall anywhere."""
    pick = random.Random(seed)
    words: list[str | None] = []
    for _ in range(60):
        word = "".join(pick.choices("abné", k=pick.choice([4, 5, 7, 9, 12])))
        words += [word] * pick.choice([1, 2, 30, 400])
        for _ in range(6):
            i, letter = pick.randrange(len(word)), pick.choice("abx")
            other = pick.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])
            words += [other] * pick.choice([1, 2, 3, 25])
    words += ["lantern"] * 450 + ["lanterns"] * 40 + ["lanternes"] * 3
    return [*words, None, "", "ab", "ananananananan", "ananananananan", "anananananana", "anananananana", "x" * 5000, "x" * 5000]


@pytest.mark.parametrize("least", [4, 7])
def test_variants_equal_brute_force(spark, least):
    words = made_words(least)
    counts = {w: n for w, n in collections.Counter(words).items() if w and len(w) >= least and n >= 2}
    partners = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: best for w, p in partners.items() if p and counts[best := min(p, key=lambda v: (-counts[v], v))] >= 10 * counts[w]}
    expected = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        expected.add((word, n, len(partners[word]), form.get(word), counts.get(form.get(word)), root))
    rows = spark.createDataFrame([(w, "other") for w in words], "word string, n string")
    found = spelling.spelling_variants(rows, least_length=least)
    assert {tuple(r) for r in found.select("word", "n", "n_near", "form", "form_n", "root").collect()} == expected
    assert any(row[3] and row[5] != row[3] for row in expected)


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_pivots_are_the_cheapest_pair_that_does_not_overlap():
    pick = random.Random(4)
    for _ in range(300):
        places = sorted(pick.sample(range(9), pick.choice([3, 4, 5])))
        grams = [(place, pick.randrange(6)) for place in places]
        cost = dict(grams)
        least = min(cost[a] + cost[b] for a in places for b in places if b >= a + 2)
        chosen = sorted(spelling.pivots(grams))
        assert chosen[1] >= chosen[0] + 2 and sum(cost[p] for p in chosen) == least


# ---- benchmark leaks ----

def plain_words(text: str | None) -> list[re.Match]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower))


def brute_leaks(documents, items, size):
    windows = collections.defaultdict(set)
    for item, text in items:
        words = [m.group() for m in plain_words(text)]
        for k in range(max(1, len(words) - size + 1)) if words else ():
            windows[tuple(words[k : k + size])].add(item)
    for doc_id, text in documents:
        found, hit, held = plain_words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(m.group() for m in found[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    held |= ids - {None}
        spans = []
        for k in sorted(hit):
            if k - 1 in hit:
                spans[-1] = (spans[-1][0], found[k].end())
            else:
                spans.append((found[k].start(), found[k].end()))
        yield doc_id, len(found), len(hit), sorted(map(str, held)), spans


@pytest.fixture(scope="module")
def exam():
    """Documents of few words, some holding parts of the items, and odd rows of both."""
    pick = random.Random(6)
    vocabulary = ["one", "Two", "drei", "fünf", "x1", "日本"]
    items = [(i, ", ".join(pick.choices(vocabulary, k=pick.choice([2, 4, 6, 9])))) for i in range(12)]
    items += [(3, "only here"), (None, "without id two"), (20, None), (21, " .. "), (22, items[0][1])]
    documents = [(i, "\n".join(pick.choices([*vocabulary, "other", "rest"], k=pick.choice([0, 3, 40, 200])))) for i in range(40)]
    documents += [(50, items[2][1].upper()), (50, items[2][1]), (None, f"é! {items[4][1]} é"), (51, None), (52, "only here " * 3000), (53, "one " * 5000)]
    return documents, items


@pytest.mark.parametrize("shard, block", [(8 << 20, 16 << 20), (300, 60)])
def test_leaks_equal_brute_force(spark, exam, monkeypatch, shard, block):
    monkeypatch.setattr(leaks, "SHARD_BYTES", shard)
    monkeypatch.setattr(leaks, "PHRASE_BYTES", block)
    documents, items = exam
    found = leaks.find_leaks(
        spark.createDataFrame([(*d, "x") for d in documents], "doc_id bigint, text string, items string").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"), size=5,
    )
    rows = [(r.doc_id, r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans]) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(brute_leaks(documents, items, 5), key=str)


def test_nothing_leaks_from_or_into_no_rows(spark):
    some, none = (spark.createDataFrame(rows, "doc_id bigint, item_id bigint, text string") for rows in ([(1, 1, "a b")], []))
    assert leaks.find_leaks(none, some).collect() == []
    assert [r.n_hit for r in leaks.find_leaks(some, none).collect()] == [0]


def test_leak_query_counts_words_in_ten_word_passages(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(7, f"start {passage} end"), (8, passage[:20])], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, passage), (9, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {tuple(r) for r in queries.benchmark_leaks(spark, str(tmp_path)).collect()}
    assert found == {(7, 14, 12, 2, digest([10, 9]), True), (8, 7, 0, 0, digest([]), False)}


# ---- conversation trie ----

def brute_trie(talks: dict[int, list[tuple[str, str]]]):
    members = collections.defaultdict(list)
    for conv in sorted(talks):
        for k in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:k])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node in members:
        for k in range(len(node) + 1):
            leaves[node[:k]] += node not in children
            saved[node[:k]] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    for node, convs in members.items():
        ends = [c for c in convs if len(talks[c]) == len(node)]
        yield (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node], digest(ends))


@pytest.mark.parametrize("id_bits", [16, 1])
def test_trie_equals_brute_force(spark, monkeypatch, id_bits):
    monkeypatch.setattr(tries, "ID_BITS", id_bits)
    pick = random.Random(7)
    talks = {c: [(pick.choice(["user", ""]), pick.choice(["hé", "", "three"])) for _ in range(pick.choice([0, 1, 2, 3, 7, 8]))] for c in range(60)}
    talks |= {100: [("user", "again")] * 70, 101: [("user", "again")] * 65, 102: [("user", "x" * 100_000)], 103: [("user", "x" * 100_000)]}
    rows = [(c, k if k else None, r or None, t or None, "x") for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], "conv_id bigint, turn int, role string, text string, size string").repartition(3)
    members = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    assert sorted(map(tuple, tries.prefix_trie(turns, members).collect()), key=str) == sorted(brute_trie(talks), key=str)


def test_trie_of_no_and_of_silent_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert tries.prefix_trie(turns).collect() == []
    silent = spark.createDataFrame([(4,), (2,)], "conv_id bigint")
    assert [tuple(r) for r in tries.prefix_trie(turns, silent).collect()] == [(2, 0, None, 2, 0, 1, 0, digest([2, 4]))]
