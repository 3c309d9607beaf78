"""Each stage of the corpus pipeline, and all of them.  Texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import quality


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(9)
    return [" ".join("".join(pick.choices("abcdefg", k=5)) for _ in range(60)) for _ in range(6)]


def test_good_texts_stay_whole(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.withColumn("score", F.lit(7))
    kept = corpus_pipeline.keep_good_texts(spark, docs, sf001)
    assert kept.columns == docs.columns and {r.score for r in kept.select("score").distinct().collect()} == {7}
    scored = quality.score_quality(docs, quality.train(docs, labels)).where(F.col("score") >= corpus_pipeline.LEAST_QUALITY)
    assert 0 < kept.count() == scored.count() < docs.count()


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_one_document_of_each_group_stays(spark, sf001, texts, kind):
    near = texts[0].rsplit(" ", 1)[0] + " end"
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]), (None, texts[0]), (3, near), (4, texts[1]), (4, texts[2]), (None, texts[3]), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], f"doc_id {kind}, text string, component_id string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001)
    assert kept.columns == docs.columns
    left = [r.text for r in kept.collect()]
    assert len([t for t in left if t in (texts[0], near)]) == 1
    assert sorted(t or "" for t in left if t not in (texts[0], near)) == sorted([*texts[1:4], "", ""])


def test_all_stages(spark, sf001):
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() > 0
    assert tokens.where("n_tokens != size(ids)").isEmpty()
