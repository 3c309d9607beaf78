"""Prepare a training corpus: drop poor texts, keep one of each near-duplicate group, mix the sources, encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a frame, which is written
as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.llm import bpe, jaccard, mixing, quality
from marketlake.llm.queries import source_weights, table
from marketlake.llm.tables import stored

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below ``LEAST_QUALITY``."""
    score = quality.scorer(quality.train(docs, table(spark, sf_dir, "labels")))
    return docs.where(score(F.col("text")) >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, whether or not their ids are missing or repeated.

    Documents are told apart by a hash of id and text, so that only equal rows share one.
    """
    row = F.xxhash64("doc_id", "text")
    found = jaccard.near_duplicates(docs.select(row.alias("doc_id"), "text"), size=5, percent=80)
    found = found.select(F.col("doc_id").alias("_row"), "component_id")
    kept = docs.withColumn("_row", row).join(found.where("component_id != _row").select("_row"), "_row", "left_anti")
    # Equal rows are few, and only they are moved.
    equal = found.groupBy("_row").count().where("count > 1").select("_row")
    once = kept.join(equal, "_row", "left_semi").dropDuplicates(["_row", "doc_id", "text"])
    return kept.join(equal, "_row", "left_anti").unionByName(once).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, as many words as there are; texts are repeated or cut as needed."""
    return mixing.mix_documents(docs, source_weights(docs), share=1.0, most=2.0)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text in the mix."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return bpe.encode(docs, file.read()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_by_source),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
