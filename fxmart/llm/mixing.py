"""Mix sources to target sizes by entropy balancing.

Each document gets a rate, the number of copies that the mix takes of it on
average. Of all rates that give every source its target number of words, those
are sought that stay closest to one copy each, by relative entropy. They are
exponentially tilted: a document of n words has the rate exp(slope * n), up to a
given number of copies, with one slope for each source. The slopes solve a
convex problem and are found by Newton's method.

The slope acts on a document's size alone, so documents of one source and size
are one cell. A Newton step is an aggregation over the cells. Rates then become
whole copies: along the cells of a source, from long documents to short ones, the
copies given never differ by more than one from the sum of the rates, so the words
taken differ from the target by the longest document at most, and mostly by far less.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmart.llm import places, tables

SPACE = " \t\n\x0b\f\r"

# A source's words are right when they differ from the target by this share at most, before rounding.
CLOSE = 1e-7

# Ways to round that are compared for each source.
OFFSETS = 16

# Sums of these are exact, so that reruns agree to the last bit whatever the order of rows.
EXACT = "decimal(38,6)"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null counts as empty."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def share_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: int = 2) -> DataFrame:
    """``sizes`` with ``target``: how much of each source a mix should take.

    sizes: source, source_size. The sources, by code point and null last, have the
    given weights, which repeat. They share ``total`` times the sum of all sizes;
    what would exceed ``most`` times a source's size goes to the others by weight.
    """
    order = [F.col("source").isNull(), F.col("source")]
    placed = places.numbered(sizes.withColumn("all", F.lit(0)), ["all"], order)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights))
    limited = tables.written(placed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).cast("double").alias("limit")), "source_weights")
    level, full = 0.0, -1  # words for each unit of weight, and how many sources are at their limit
    while True:
        reached = F.col("weight") * level >= F.col("limit")
        now, fixed, open_weight, size = limited.agg(
            F.count_if(reached), F.sum(F.when(reached, F.col("limit"))), F.sum(F.when(~reached, F.col("weight"))), F.sum("source_size")
        ).first()
        if now == full or not open_weight:
            break
        full, level = now, (total * size - (fixed or 0.0)) / open_weight
    return limited.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _rate(most: int) -> Column:
    """Copies of a document on average."""
    return F.exp(F.least(F.col("slope") * F.col("size"), F.lit(math.log(most))))


def _slopes(cells: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(key, slope): the slope that gives each source its target. cells: key, size, docs. targets: key, target."""
    share = F.col("target") / F.col("source_size")
    # At the limit every document is taken whole; a target of nothing leaves no copies.
    state = targets.where("source_size > 0").select(
        "key", "target", F.least(F.ln(share), F.lit(0.0)).alias("low"), F.lit(math.log(most)).alias("high"),
        F.when(share >= most, math.log(most)).when(share <= 0, float("-inf")).otherwise(0.0).alias("slope"),
    ).withColumn("open", F.abs("slope") < F.lit(math.log(most)))
    state = tables.written(state, "slopes")
    while state.where("open").limit(1).count():
        rate, words = _rate(most), F.col("size") * F.col("docs")
        met = cells.join(state.where("open"), "key").groupBy("key", "target", "low", "high", "slope").agg(
            F.sum((words * rate).cast(EXACT)).cast("double").alias("taken"),
            F.sum(F.when(rate < most, words * F.col("size") * rate).otherwise(0.0).cast(EXACT)).cast("double").alias("gain"),
        )
        log_gap = F.ln(F.col("taken") / F.col("target"))
        below = F.col("taken") < F.col("target")
        met = met.select(
            "key", "target", "slope", (F.abs(F.col("taken") - F.col("target")) > CLOSE * F.col("target")).alias("open"),
            F.when(below, F.col("slope")).otherwise(F.col("low")).alias("low"),
            F.when(below, F.col("high")).otherwise(F.col("slope")).alias("high"),
            (F.col("slope") - F.try_divide(log_gap * F.col("taken"), F.col("gain"))).alias("newton"),
        )
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        better = F.when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        # A slope between two neighbouring numbers cannot be improved.
        is_open = F.col("open") & (better != F.col("slope"))
        met = met.select("key", "target", "low", "high", F.when(is_open, better).otherwise(F.col("slope")).alias("slope"), is_open.alias("open"))
        state = tables.written(met.unionByName(state.where("not open")), "slopes")
    return state.select("key", "slope")


def _copies(cells: DataFrame, slopes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(key, size, each, more): every document of the cell is taken ``each`` times, the first ``more`` once more.

    Counting starts at the offset that brings the source's words closest to its target.
    A source has few different sizes for its many words, so its cells fit one task.
    """
    longest_first = Window.partitionBy("key").orderBy(F.desc("size"))
    rated = cells.join(slopes, "key").withColumn("due", (F.col("docs") * _rate(most)).cast(EXACT))
    rated = tables.written(rated.withColumn("so_far", F.sum("due").over(longest_first).cast(EXACT)), "rated_cells")
    tried = rated.withColumn("offset", F.explode(F.array(*[F.lit((2 * i + 1) / (2 * OFFSETS)) for i in range(OFFSETS)])))
    given = F.floor(F.col("so_far") + F.col("offset")) - F.floor(F.col("so_far") - F.col("due") + F.col("offset"))
    tried = tried.withColumn("given", F.least(given.cast("long"), F.col("docs") * most))
    words = tried.groupBy("key", "offset").agg(F.sum(F.col("given") * F.col("size")).alias("taken"))
    gap = F.struct(F.abs(F.col("taken") - F.col("target")), "offset")
    best = words.join(targets, "key").groupBy("key").agg(F.min_by("offset", gap).alias("offset"))
    return tried.join(best, ["key", "offset"]).select(
        "key", "size", F.floor(F.col("given") / F.col("docs")).alias("each"), (F.col("given") % F.col("docs")).alias("more")
    )


def mix_sources(docs: DataFrame, targets: DataFrame, most: int = 2) -> DataFrame:
    """``docs`` with ``target`` (its source's), ``source_size`` and ``copies``.

    docs: doc_id, source, size (words, not null) and any other short columns, which stay
    (those called target, source_size or copies are replaced). targets: source,
    source_size, target, one row for each source; null is a source too. No document gets
    more than ``most`` copies. Documents without words get one copy, as no target
    depends on them. Which documents of equal size get a copy more is drawn by a hash
    of their ids, so reruns agree; rows with the same id, source and size may swap
    copies. An empty table gives no rows.
    """
    docs = docs.drop("target", "source_size", "copies")
    docs = tables.written(docs.withColumn("key", places.text_key(F.col("source"))), "sized_documents")
    targets = tables.written(targets.select(places.text_key(F.col("source")).alias("key"), "source_size", "target"), "targets")
    cells = tables.written(docs.where("size > 0").groupBy("key", "size").agg(F.count("*").alias("docs")), "cells")
    copies = _copies(cells, _slopes(cells, targets, most), targets, most)
    placed = places.numbered(docs.withColumnRenamed("size", "words"), ["key", "words"], [F.xxhash64("doc_id"), F.col("doc_id")])
    placed = placed.withColumnRenamed("words", "size")
    return placed.join(copies, ["key", "size"], "left").join(targets, "key").select(
        *[f"`{c}`" for c in docs.columns if c != "key"], "source_size", "target",
        F.coalesce(F.col("each") + (F.col("place") < F.col("more")).cast("long"), F.lit(1)).alias("copies"),
    )


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes of each, with sources weighted 3, 1, 2 and half as many words again in all."""
    docs = tables.read(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = tables.written(docs, "document_sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    mixed = mix_sources(docs, share_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
