"""Mix sources to target weights in blocks of equal size.

The number of blocks that each source gets follows the Sainte-Lague method:
block after block goes to the source with the highest quotient
``weight / (2 * blocks so far + 1)``.  The same rule splits a source's blocks
over its shards, which bound the running sums however large one source is.  In
a shard the documents lie end to end in seeded order, cut into blocks; the shard
takes its quota of consecutive blocks from a seeded start, going round again
when the quota exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
SHARD_WORDS = 1_000_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def shares(sources: DataFrame, most: float) -> DataFrame:
    """Add ``target``: ``total`` split by ``weight``, none above ``most`` times its ``source_size``.

    What a full source cannot hold is shared by weight among the others.  Taken
    by their room per weight, a source is full exactly when an equal level over
    it and all later ones would exceed its room; the first that is not full
    sets the level of the rest.
    """
    by_room = Window.orderBy(F.col("room") / F.nullif("weight", F.lit(0)), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counted = sources.withColumn("room", F.when(F.col("weight") > 0, most * F.col("source_size")).otherwise(0.0))
    level = (F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.nullif(F.sum("weight").over(after), F.lit(0))
    levels = counted.withColumn("level", F.coalesce(level, F.lit(0.0))).withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
    rest = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("full"), F.col("room")).otherwise(rest * F.col("weight"))
    return levels.withColumn("target", target).drop("room", "total", "level", "full")


def _same(left: str, right: str, columns: list[str]) -> Column:
    match = F.lit(True)
    for name in columns:
        match &= F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return match


def apportion(rows: DataFrame, within: list[str], weight: str, seats: str, order: list[str]) -> DataFrame:
    """Add ``quota``: ``seats`` of each ``within`` group given to its rows by highest Sainte-Lague quotient.

    Seats that any row is certain to win are given by rounding at a slightly too
    high price per seat.  Fewer seats than rows are then left, and only the
    quotients that can win one of them are listed and ranked.
    """
    group = Window.partitionBy(*within)
    count, sum_weight = F.count("*").over(group), F.sum(F.col(weight).cast("double")).over(group)
    fair = lambda n: F.when(F.col("_sum") > 0, F.col(weight) * n / F.col("_sum")).otherwise(0.0)
    sure = F.floor(fair(F.greatest(F.col(seats) - F.col("_rows") / 2, F.lit(0.0))) + 0.5)
    most = F.ceil(fair(F.col(seats) + F.col("_rows") / 2) + 0.5)
    rows = rows.withColumn("_rows", count).withColumn("_sum", sum_weight)
    rows = rows.withColumn("_sure", F.least(sure, F.floor(F.col(seats)))).withColumn("_most", most)
    rows = rows.withColumn("_left", F.col(seats) - F.sum("_sure").over(group))
    key = [*within, *order]
    more = rows.where("_sum > 0 and _left > 0").withColumn("_next", F.explode(F.expr("sequence(_sure, greatest(_sure, _most))")))
    best = Window.partitionBy(*within).orderBy((F.col(weight) / (2 * F.col("_next") + 1)).desc(), *order)
    won = more.withColumn("_rank", F.row_number().over(best)).where("_rank <= _left").groupBy(*key).agg(F.count("*").alias("_won"))
    joined = rows.alias("r").join(won.alias("w"), _same("r", "w", key), "left")
    return joined.select("r.*", (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("quota")).drop("_rows", "_sum", "_sure", "_most", "_left")


def _taken(rows: DataFrame, weights: DataFrame, share: float, most: float, block_words: int, seed: int) -> DataFrame:
    """Add the mix's columns to ``rows(doc_id, source, size, ...)``."""
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.alias("s").join(weights.alias("w"), _same("s", "w", ["source"]), "left")
    sources = sources.select("s.*", F.coalesce("w.weight", F.lit(0)).cast("double").alias("weight"))
    everything = Window.partitionBy()
    sources = shares(sources.withColumn("total", share * F.sum("source_size").over(everything)), most)
    sources = sources.withColumn("seats", F.round(F.sum("target").over(everything) / block_words))
    sources = stored(apportion(sources, [], "target", "seats", ["source"]).withColumnRenamed("quota", "blocks"), "sources")

    split = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1))
    known = rows.alias("d").join(sources.alias("s"), _same("d", "s", ["source"])).select("d.*", "source_size", "target", "blocks")
    known = known.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), split))
    shards = known.groupBy("source", "shard").agg(F.sum("size").alias("length"), F.max("blocks").alias("blocks"))
    # Written, so that Spark knows its size and, while it is small, need not move the documents to meet it.
    shards = stored(apportion(shards, ["source"], "length", "blocks", ["shard"]).select("source", "shard", "length", "quota"), "shards")

    known = known.alias("d").join(shards.alias("s"), _same("d", "s", ["source", "shard"])).select("d.*", "length", "quota")
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    some = F.greatest("length", F.lit(1))
    blocks = F.floor(F.col("length") / block_words) + 1
    laid = (
        known.withColumn("stop", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("begin", F.col("stop") - F.col("size"))
        .withColumn("words", F.least(F.col("quota") * block_words, F.floor(most * F.col("length"))))
        .withColumn("copies", F.floor(F.col("words") / some))
        .withColumn("open", F.pmod(F.xxhash64("source", "shard", F.lit(seed)), blocks) * block_words)
        .withColumn("close", F.col("open") + F.pmod("words", some))
    )
    part = lambda start, stop: F.struct(
        (F.greatest("begin", start) - F.col("begin")).alias("start"), (F.least("stop", stop) - F.col("begin")).alias("stop")
    )
    parts = F.array(part(F.col("open"), F.least("close", "length")), part(F.lit(0), F.col("close") - F.col("length")))
    laid = laid.withColumn("parts", F.filter(parts, lambda p: p["stop"] > p["start"]))
    extra = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["stop"] - p["start"])
    return laid.withColumn("taken", F.col("copies") * F.col("size") + extra).drop("shard", "length", "quota", "blocks", "begin", "stop", "words", "open", "close")


def mix_plan(documents: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, block_words: int = 16, seed: int = 0) -> DataFrame:
    """Say how much a weighted mix takes from each document.

    ``documents`` needs ``doc_id, text, source``, other columns are ignored;
    ``weights(source, weight)`` has one row per source, null being a source of
    its own.  The mix holds ``share`` times all words; no source and no document
    gives more than ``most`` times its own.  Returns one row per document:
    ``doc_id, source, size, source_size, target`` (its source's), ``taken`` (words,
    repeats counted), ``copies`` (of the whole text) and ``parts`` (word ranges taken
    besides).  Null and blank texts have size 0 and give nothing, nor do sources
    without a weight.  The same rows and seed give the same mix in any order.
    """
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return _taken(rows, weights, share, most, block_words, seed)


def mix_documents(documents: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, block_words: int = 16, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``documents``, repeated and cut as :func:`mix_plan` says.

    All columns are kept; ``text`` of a partly taken document holds only the words
    taken.  A repeated document gives several rows with the same ``doc_id``.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), row)
    taken = _taken(rows, weights, share, most, block_words, seed)
    whole = F.transform(F.expr("if(copies > 0, sequence(1L, copies), array())"), lambda i: F.struct(F.lit(0).cast("bigint").alias("start"), F.col("size").alias("stop")))
    each = taken.where("taken > 0").select("row", "size", F.explode(F.concat(whole, "parts")).alias("part"))
    # The span between the first word and the end of the last one, white space as it was.
    words = F.regexp_extract_all(F.col("row.text"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.rtrim(F.array_join(F.slice(words, F.col("part.start").cast("int") + 1, (F.col("part.stop") - F.col("part.start")).cast("int")), ""))
    text = F.when(F.col("part.stop") - F.col("part.start") == F.col("size"), F.col("row.text")).otherwise(cut)
    return each.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
