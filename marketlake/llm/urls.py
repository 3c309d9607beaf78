"""Judge URLs by host and path rules, by looking up hashed URL expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path up to a query or fragment; both empty without one."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to the ``page_id`` and ``url`` of every page.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains if the
    URL's path starts with the rule's.  The longest rule wins, on equal length the
    one with the longer host, then ``block``.  ``rule`` is the winner's host and path
    as one text, null if none fits; then the verdict is ``otherwise``.

    Each URL is expanded into the host endings and path beginnings that have the
    label count and path length of some rule.  They meet the rules on the first
    32 bits of their SHA-256, and the whole digest confirms.  Null URLs, and
    those without ``://``, have an empty host and path; repeated rows are kept.
    """
    rule = F.concat("host", "path")
    known = rules.select(
        F.translate("host", ascii_uppercase, ascii_lowercase).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).where("host != ''")
    known = known.select(
        rule.alias("rule"), "verdict", F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("reach"), F.sha2(rule, 256).alias("digest")
    )
    # Bounded by what hosts and paths can be: at most 127 labels, and the lengths of the rules' paths.
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.reach).alias("reach")) for r in known.select("labels", "reach").distinct().collect()]
    host, path = host_and_path(F.col("url"))
    parted = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    if not shapes:
        return parted.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))

    short = F.substring("digest", 1, 8).alias("short")
    ending = F.expr("substring_index(host, '.', -shape.labels)")
    expressions = (
        parted.select("host", "path").where("host != ''").distinct()
        .select("host", "path", F.explode(F.array(*shapes)).alias("shape"))
        .where("size(split(host, '[.]')) >= shape.labels and length(path) >= shape.reach")
        .withColumn("digest", F.sha2(F.concat(ending, F.expr("substring(path, 1, shape.reach)")), 256))
        .select("host", "path", "digest", short)
    )
    rank = F.struct(F.length("rule"), "labels", F.col("verdict") == "block")
    best = (
        expressions.alias("e").join(known.select("*", short).alias("k"), F.expr("e.short = k.short and e.digest = k.digest"))
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    )
    judged = parted.join(best, ["host", "path"], "left")
    return judged.select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
