"""Corpus operators against brute force, other libraries and held-out rows.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm import backoff, bitsliced, bpe, fingerprints, htmltext, jaccard, licenses, mixing, quality, queries, urls

DOCS = "doc_id bigint, text string, source string, size string"


def made_texts(count: int, seed: int = 1) -> list[str | None]:
    """Random words with copies, near copies, empty, null and long texts among them."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [" ".join(pick.choices(vocabulary, k=pick.choice([1, 2, 5, 60, 90]))) for _ in range(count)]
    for i in range(0, count - 3, 4):
        words = texts[i].split()
        words[pick.randrange(len(words))] = "Other"
        texts[i + 1] = " ".join(words)
        texts[i + 2] = texts[i].upper() if pick.random() < 0.3 else texts[i + 2]
    return [*texts, None, "", " \n\t", "long " * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, "x") for i, t in enumerate(made_texts(80))], DOCS).repartition(3)


def words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def test_near_duplicates_equal_brute_force(documents):
    texts = {r.doc_id: words(r.text) for r in documents.collect()}
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for i, w in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents, 3, 90).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_do_not_depend_on_the_type_of_ids(documents):
    by_type = [{(r.doc_id, r.component_id) for r in jaccard.near_duplicates(documents.withColumn("doc_id", F.col("doc_id").cast(t)), 3, 90).collect()} for t in ("int", "bigint")]
    assert by_type[0] == by_type[1]


def test_near_duplicates_of_no_rows(documents):
    assert jaccard.near_duplicates(documents.where("false")).collect() == []


def test_mix_meets_targets(spark, documents):
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 1)], "source string, weight int")
    plan = mixing.mix_plan(documents, weights, share=1.2).collect()
    taken, total = collections.Counter(), sum(r.size for r in plan)
    for row in plan:
        assert row.size == len(words({r.doc_id: r.text for r in documents.collect()}[row.doc_id])) if row.doc_id < 5 else True
        assert row.taken <= 2 * row.size
        taken[row.source] += row.taken
    targets = {r.source: r.target for r in plan}
    assert sum(targets.values()) == pytest.approx(1.2 * total)
    assert all(abs(taken[s] - t) <= 16 for s, t in targets.items())
    mixed = mixing.mix_documents(documents, weights, share=1.2)
    assert mixed.columns == documents.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 53_000, "b": 24_000, "c": 23_000, "d": 0, "e": 700}
    won = collections.Counter()
    for _ in range(17):
        won[max(votes, key=lambda s: votes[s] / (2 * won[s] + 1))] += 1
    rows = spark.createDataFrame([(s, v, 17) for s, v in votes.items()], "source string, votes bigint, seats int")
    assert {r.source: r.quota for r in mixing.apportion(rows, [], "votes", "seats", ["source"]).collect()} == {s: won[s] for s in votes}


def test_top_products_equal_brute_force(spark):
    pick = random.Random(2)
    rows = [(i, [pick.randrange(-200, 200) for _ in range(12)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)] + [(2000, None), (2001, [])]
    vectors = spark.createDataFrame(rows, "id bigint, parts array<bigint>")
    found = collections.defaultdict(list)
    for r in bitsliced.top_products(vectors, vectors.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    known = {i: p for i, p in rows if p is not None}
    for query in (i for i in known if i % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(p, known[query])), i) for i, p in known.items() if i != query]
        assert found[query] == [(i, -s) for s, i in sorted(scores)[:5]]


def test_bpe_equals_tokenizers():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own, other = bpe.WordBpe(file.read()), tokenizers.Tokenizer.from_file(path)
    other.no_truncation()
    for text in ["", "Don't STOP!!  123", "ΟΔΥΣΣΕΥΣ é ß", "<|endoftext|>x", "a" * 5000, "日本語 👩‍👩‍👧\tx", *filter(None, made_texts(20))]:
        ids = other.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == other.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("html, text", [
    ("<nav><a href=x>Menu</a></nav><article><h1>T &amp; t</h1><p><b>One,\n two<br><p>Three</article><footer>F</footer>", "T & t\nOne, two\nThree"),
    ("<div id=top-menu>m</div><div><h1>T</h1><div><p>Some, text.<p>More</div></div><div class=comments><p>Long, comment, with, many, commas</div>", "T\nSome, text.\nMore"),
    ("<script>var a='</p>'</script>", ""), ("<div>" * 2000 + "deep", "deep"), ("plain", "plain"),
    ("<div class=content-sidebar-wrap><main><p>Short text.</main><div class=sidebar><p>Side, side, side, side.</div></div>", "Short text."),
    ("<div class='x-widget x-widget-menu'>Menu</div><div class=x-widget><p>One, two, three.<p>Four, five.</div>", "One, two, three.\nFour, five."),
    (f"<div><div>{'<p>' + 'long ' * 100}{'<p>' + 'more ' * 100}</div><div><p>{'last ' * 20}</div><div><a href=x>{'Link ' * 30}</a></div></div>", "\n".join(" ".join([w] * n) for w, n in [("long", 100), ("more", 100), ("last", 20)])),
    (f"<form><input name=state><div>{'<p>' + 'long, ' * 50}</div><div><label>Name</label><button>Send</button></div></form>", " ".join(["long,"] * 50)),
    (f"<div>{'<p>' + 'long, ' * 50}</div><form><label>Your name, please</label><input></form>", " ".join(["long,"] * 50)),
    (f"<div><article><p>{'long ' * 60}</article><ol class=commentlist><li><p>{'I, too, say, ' * 20}</ol></div>", " ".join(["long"] * 60)),
    (f"<div><div><p>{'long ' * 60}</div><ol class=commentlist><li><p>{'I, too, say, ' * 20}</ol></div>", " ".join(["long"] * 60)),
    (f"<article><header><h1>Title</h1></header><p>{'long ' * 60}</article>", " ".join(["long"] * 60)),
    (f"<div><section><div>{('<p>' + 'long, ' * 50) * 3}</div></section><section><div><p>The end.</div></section></div>", "\n".join([" ".join(["long,"] * 50)] * 3 + ["The end."])),
])
def test_main_text(html, text):
    assert htmltext.main_text(html) == text


def test_fingerprints_follow_edits(spark):
    pick = random.Random(3)
    first, other = (" ".join("".join(pick.choices(letters, k=5)) for _ in range(300)) for letters in ("abcdefgh", "mnopqrst"))
    rows = spark.createDataFrame([(1, first, first), (2, first, first[:1500] + other[:200]), (3, first, other), (4, None, "")], "id int, a string, b string")
    made = fingerprints.fingerprint(rows, {"a": "x", "b": "y"})
    near = {r.id: r.near for r in made.select("id", fingerprints.likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    assert near[1] == near[4] == 1 and 1 > near[2] > near[3] >= 0


def test_licenses_are_found(spark):
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, "he has a driver's license"), (3, None), (4, "x " * 500 + "Licensed under CC BY-NC 4.0. " + "y " * 500)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), licenses.fit(["some other text"] * 20)).collect()
    assert {(r.doc_id, r.family) for r in found} == {(1, "mit"), (4, "cc")}
    assert next(r.start for r in found if r.doc_id == 1) == 5


WRAPPED = {
    "mit": """MIT License

Copyright (c) 2020 A. Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "bsd": """Copyright (c) 2020, A. Nobody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
    "gpl": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
}


def test_wrapped_licenses_are_found_once(spark):
    """The usual texts with a made-up holder, alone and between other paragraphs."""
    rows = [(family, text) for family, text in WRAPPED.items()] + [(family, f"Some words\nof prose.\n\n{text}\n\nMore\nprose.") for family, text in WRAPPED.items()]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id bigint, text string")
    found = licenses.find_licenses(documents, licenses.fit(["some other text"] * 20)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(i, family) for i, (family, _) in enumerate(rows)]
    assert all(rows[r.doc_id][1][r.start :].startswith(r.passage) for r in found)


# Known notices in their usual surroundings, with made-up names.
USUAL_NOTICES = [
    ("isc", "Copyright 2020 A. Nobody\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("public", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."),
    ("public", "CC0 1.0 Universal\n\nStatement of Purpose"),
    ("epl", "Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM IS PROVIDED"),
    ("bsd", "BSD 2-Clause License\n\nCopyright (c) 2020, A. Nobody"),
    ("mit", "The tool is small. MIT licensed."),
    ("gpl", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"),
    ("apache", "                                 Apache License\n                           Version 2.0, January 2004\n"),
    ("mit", "This library is distributed and released under the terms of the MIT License, see below."),
    ("apache", "The code here is licensed under the Apache License, Version 2.0 as of last year."),
    ("gpl", "You may share it: this work is licensed under version 3 of the GNU General Public License."),
    ("mit", "You can use this project under the terms of the MIT license."),
    ("apache", "This project uses the Apache 2.0 license."),
    ("bsd", "Distributed under the 3-clause BSD license."),
    ("cc", "Text is available under the Creative Commons Attribution-ShareAlike License."),
    ("gpl", "It is free software, licensed under GPL version 2 or later."),
    ("public", "The author has dedicated this work to the public domain."),
    ("mpl", "Covered by the Mozilla Public License 2.0."),
]
# Made-up wording that differs from every notice the classifier learns from.
REWORDED_NOTICES = [
    ("mit", "MIT is the license of this package."),
    ("mit", "All code in this folder falls under the MIT license unless noted."),
    ("apache", "We publish the source under Apache License 2.0."),
    ("apache", "License: Apache 2.0"),
    ("bsd", "You may copy it under a BSD license."),
    ("gpl", "This package is GPL version 3 software, licensed to everyone."),
    ("gpl", "The GNU General Public License applies to all files."),
    ("cc", "Photos: Creative Commons Attribution 4.0"),
    ("cc", "The text may be reused under CC BY 4.0."),
    ("isc", "The ISC license covers this module."),
    ("isc", "ISC licensed, like most of its dependencies."),
    ("public", "I place this program in the public domain."),
    ("mpl", "Files are under the Mozilla Public License, version 2.0."),
    ("epl", "Made available under the Eclipse Public License 2.0."),
    ("reserved", "(c) 2020 A. Nobody, all rights are reserved."),
]
UNLIKE_NOTICES = [
    "She got her pilot license in June 1991.", "The library is open to the public, with or without a fee.", "He studied at MIT and was licensed as an engineer.",
    "The eclipse drew a large public.", "Version 2.0 came out in January 2004.", "They waived the fee for all neighboring towns.", "Universal rights were granted to any person.",
    "The general public may use the software for any purpose.", "Drivers need a licence from the state, renewed every five years.",
    "Copyright law changed twice in the last century.", "The source of the river is in the mountains; its use is restricted.", "An apache helicopter needs a license to land.", "The permission of the owner is required.",
]


def test_licenses_in_other_wording(spark):
    """Known notices are all found, two fifths of the reworded ones too, and look-alikes are left alone."""
    texts = [*USUAL_NOTICES, *REWORDED_NOTICES, *((None, text) for text in UNLIKE_NOTICES)]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id bigint, text string")
    told = {(r.doc_id, r.family) for r in licenses.find_licenses(documents, licenses.fit(["some other text"] * 20)).collect()}
    right = [(i, family) in told for i, (family, _) in enumerate(texts)]
    known, new = len(USUAL_NOTICES), len(REWORDED_NOTICES)
    assert all(right[:known])
    assert sum(right[known : known + new]) >= 0.4 * new
    assert not [i for i, _ in told if i >= known + new]


def test_quality_on_held_out_rows(spark, sf01):
    documents, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(documents, labels.where("doc_id % 5 != 0"))
    rows = quality.score_quality(documents, model).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert sum((r.score >= 0.3) == r.quality for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_backoff_equals_brute_force(documents, monkeypatch, order):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 50_000)
    texts = {r.doc_id: words(r.text) for r in documents.collect()}
    grams = {i: collections.Counter(tuple(w[k : k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1)) for i, w in texts.items()}
    every, total = sum(grams.values(), collections.Counter()), sum(map(len, texts.values()))
    for row in backoff.score_documents(documents, order).collect():
        text, count = texts[row.doc_id], lambda g: every[g] - grams[row.doc_id][g]

        def chance(gram):
            if len(gram) == 1:
                return max(count(gram), 0.5) / max(total - len(text), 1)
            return count(gram) / count(gram[:-1]) if count(gram) else 0.4 * chance(gram[1:])

        expected = sum(math.log(chance(tuple(text[max(0, k - order + 1) : k + 1]))) for k in range(len(text)))
        assert row.log_score == pytest.approx(expected) and row.n_words == len(text)


def test_unseen_run_of_seen_pairs_costs_a_discount(spark, tmp_path):
    rows = ["a b x", "z b c", "a b c"]
    spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    scores = {r.doc_id: r.log_score for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    assert scores[2] == pytest.approx(math.log(1 / 6 * 1 * 0.4 * 1 / 2))


def test_runs_of_words_are_exchanged_in_groups(spark, sf01):
    scored = queries.language_model_scores(spark, str(sf01))
    n_words = sum(r.n_words for r in scored.select("n_words").toLocalIterator())
    scored.collect()

    def sent(node):
        held = node.metrics().get("shuffleRecordsWritten")
        inside = [node.plan()] if "QueryStage" in node.getClass().getSimpleName() else []
        below = node.children()
        return (held.get().value() if held.isDefined() else 0) + sum(map(sent, inside + [below.apply(i) for i in range(below.size())]))

    assert 0 < sent(scored._jdf.queryExecution().executedPlan().executedPlan()) < n_words / 2


def test_frequent_runs_and_odd_texts_are_counted_exactly(spark):
    # Made-up texts: one word very often, none, only white space, characters of several bytes.
    texts = ["a " * 70_000, "a a b", None, "", " \t", "\u00e9 \u6f22 A", "\u00e9 \u6f22 a"]
    rows = spark.createDataFrame([*enumerate(texts), (None, "a b")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in backoff.score_documents(rows, order=1).collect()}
    assert {i: r.n_words for i, r in found.items()} == {0: 70_000, 1: 3, 2: 0, 3: 0, 4: 0, 5: 3, 6: 3, None: 2}
    assert found[1].log_score == pytest.approx(2 * math.log(70_003 / 70_008) + math.log(1 / 70_008))
    assert found[2].log_score == 0 and found[2].perplexity is None


def test_urls_meet_the_longest_rule(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("org", "/x", "allow")], "host string, path string, verdict string")
    rows = ["http://b.A.org/xy?q", "http://a.org/y", "http://za.org/x", "http://a.org", "a.org/x", None]
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id bigint, url string"), rules, "block").orderBy("page_id")
    assert [(r.rule, r.verdict) for r in found.collect()] == [("a.org/x", "block"), ("org/", "allow"), ("org/x", "allow"), (None, "block"), (None, "block"), (None, "block")]


def test_common_prefixes_are_gathered_once_for_both_ends_of_the_pairs(spark):
    held = {1: [1, 2, 3, 4], 2: [2, 3, 4, 5], 3: [4, 5, 6, 7]}
    entries = spark.createDataFrame([(g, s) for g, shingles in held.items() for s in shingles], "group_id bigint, shingle int")
    pairs = spark.createDataFrame([(1, 2, 30, 30), (1, 3, 30, 30), (2, 3, 30, 30)], "g bigint, h bigint, n bigint, m bigint")
    found = jaccard._with_common(pairs, entries, 90)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    assert "LeftSemi" not in found._jdf.queryExecution().executedPlan().toString()
