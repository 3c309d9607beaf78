"""Corpus operators applied to the whole tables below a data root."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketlake.llm import backoff, bitsliced, bpe, htmltext, jaccard, leaks, licenses, mixing, quality


# What Spark sends to a Python worker at once; by default ten thousand rows, however long their texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20

# Whether tables that are partitioned by some of a join's keys are exchanged again by all of them; true by default.
JOIN_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table below ``root``, read in a session whose tasks hold a few megabytes of text at a time."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_weights(documents: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 in turn for the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return documents.select("source").distinct().select("source", F.element_at(F.array(F.lit(2), F.lit(3), F.lit(1)), F.pmod(place, F.lit(3)) + 1).alias("weight"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes from every document."""
    documents = table(spark, root, "documents")
    return mixing.mix_plan(documents, source_weights(documents), share=1.5, most=2.0)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates: nine tenths of their three-word shingles shared."""
    return jaccard.near_duplicates(table(spark, root, "documents"), size=3, percent=90)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector by inner product, components taken in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, root, "embeddings").where(finite)
    vectors = vectors.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("parts"))
    found = bitsliced.top_products(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def word_bpe_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of their decoded text.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    ``TOKENIZER_DIR`` names where the job starts.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoded = bpe.encode(table(spark, root, "documents"), file.read())
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), bpe.digest(F.col("ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return htmltext.extract_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    documents = table(spark, root, "documents")
    return licenses.find_licenses(documents, licenses.train(documents))


def is_held_out() -> Column:
    """A fifth of the documents, by id, that the quality model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to keep."""
    documents = table(spark, root, "documents")
    model = quality.train(documents, table(spark, root, "labels").where(~is_held_out()))
    scored = quality.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How predictable every document is from all others, by runs of up to three words."""
    spark.conf.set(JOIN_SETTING, False)
    return backoff.score_documents(table(spark, root, "documents"), order=3)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in ten-word passages of test items, and a digest of those items' ids."""
    found = leaks.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
