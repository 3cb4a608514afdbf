"""Group near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is a weighted set: each run of five words counts as often as it
occurs, times the mean inverse document frequency of its words. (Taken from the
run itself, that frequency would make the common text of a large group of copies
count least, and tear the group apart.) Weighted samples agree between two
documents with the probability of their weighted Jaccard similarity. Pairs of
samples are the keys of buckets, and only documents that share a bucket are
compared, exactly.

Buckets are not expanded into pairs. First, each bucket's most central member is
compared with all others, which joins groups of copies at the cost of one
comparison for each member. In buckets that still hold several groups, members
are then matched by their rarest shingles: similar texts must share one of them,
with little weight before it in both. That leaves few pairs to compare, and no
link between two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import runs, tables
from fxmart.llm.components import components
from fxmart.llm.decontaminate import LOWER, WORD_BYTES

SHINGLE, SIMILARITY = 5, 0.8

# At a similarity of 0.8, two documents miss all 14 buckets of two samples once in 1.6 million cases.
BANDS, ROWS = 14, 2

# Words are counted in three tables of 2**20 slots, so the frequencies have one size (twelve megabytes) for any corpus.
# A word's frequency is the least of its three counts: words that share a slot in one table rarely do in the others.
TABLES, SLOT_BITS = 3, 20

# Shingles are ordered by their count in one of this many slots. Where slots are shared, the order is less sharp, but results are the same.
ORDER_BITS = 20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = runs.words(data, offsets, WORD_BYTES)
    return runs.word_hashes(LOWER[data], starts, ends), bounds


def _slots(words: np.ndarray, bits: int) -> list[np.ndarray]:
    """Each word's slot in each table. The tables use different bits of its hash."""
    return [((words >> np.uint64(table * bits)) & np.uint64((1 << bits) - 1)).astype(np.int64) for table in range(TABLES)]


def word_weights(docs: DataFrame, bits: int = SLOT_BITS) -> np.ndarray:
    """Inverse document frequency for each slot of each table, from 1 (in every document) to 2 (in one)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(TABLES << bits, np.int64), 0
        for _, data, offsets in runs.pieces(batches):
            words, bounds = _words(data, offsets)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for table, slots in enumerate(_slots(words, bits)):
                seen = np.unique((text << bits) | slots)
                np.add.at(counts, (seen & ((1 << bits) - 1)) + (table << bits), 1)
            texts += len(bounds) - 1
        slots = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(np.append(slots, -1)), pa.array(np.append(counts[slots], texts))], ["slot", "docs"])

    found = docs.select("text").mapInArrow(count, "slot long, docs long").groupBy("slot").agg(F.sum("docs").alias("docs")).toArrow()
    # The number of texts has slot -1, the last place.
    docs_with = np.zeros((TABLES << bits) + 1)
    docs_with[found["slot"].to_numpy()] = found["docs"].to_numpy()
    total = docs_with[-1]
    return (1 + np.log((1 + total) / (1 + docs_with[:-1])) / np.log(2 + total)).astype(np.float32).reshape(TABLES, -1)


def _running_idf(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of the words' inverse document frequencies. The least count has the highest."""
    slots = _slots(words, (weights.shape[1] - 1).bit_length())
    idf = np.maximum.reduce([table[slot] for table, slot in zip(weights, slots)])
    return np.concatenate([[0], np.cumsum(idf, dtype=np.float64)])


def weighted_shingles(words: np.ndarray, weights: np.ndarray, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct shingles, in order, and their weights. Fewer words than five are one shingle."""
    size = min(shingle, len(words))
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    at = np.arange(len(words) - size + 1)
    idf = _running_idf(words, weights)
    found, first, counts = np.unique(runs.run_hash(runs.running(words), at, at + size), return_index=True, return_counts=True)
    return found, (counts * (idf[first + size] - idf[first]) / size).astype(np.float32)


@lru_cache(4)
def _seeds(count: int) -> np.ndarray:
    return runs.mixed(np.arange(count, dtype=np.uint64), 7)[:, None]


def samples(shingles: np.ndarray, weights: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """``count`` consistent weighted samples of a document.

    For each sample, every shingle draws r and c from Gamma(2, 1) and b from [0, 1), always the
    same for the same shingle. Its weight is rounded down to exp(r * (t - b)) with t a whole number, and the
    shingle with the least c / (rounded weight * exp(r)) is drawn, together with its t.
    """
    bits = runs.mixed(shingles[None, :] ^ _seeds(count))
    more = runs.mixed(bits, 1)

    def uniform(drawn: np.ndarray, part: int) -> np.ndarray:
        """Each number's bits serve three independent draws of 21 bits."""
        drawn = (drawn >> np.uint64(21 * part)) & np.uint64((1 << 21) - 1)
        return (drawn.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-21)

    r = -np.log(uniform(bits, 0) * uniform(bits, 1))
    c = -np.log(uniform(more, 0) * uniform(more, 1))
    b = uniform(bits, 2)
    t = np.floor(np.log(weights) / r + b)
    drawn = np.argmin(np.log(c) - r * (t - b + 1), axis=1)
    return runs.mixed(shingles[drawn] + t[np.arange(count), drawn].astype(np.int64).astype(np.uint64) * np.uint64(runs.BASE))


def sketches(docs: DataFrame, weights) -> DataFrame:
    """(doc_id, h1, h2, buckets): the hash of each text's words, and its buckets. Texts without words are left out."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in runs.pieces(batches):
            words, bounds = _words(data, offsets)
            some = np.flatnonzero(np.diff(bounds))
            buckets = np.zeros((len(some), BANDS), np.uint64)
            for i, text in enumerate(some):
                drawn = samples(*weighted_shingles(words[bounds[text] : bounds[text + 1]], weights.value)).reshape(BANDS, ROWS)
                buckets[i] = runs.run_hash(runs.running(drawn.ravel()), np.arange(0, drawn.size, ROWS), np.arange(ROWS, drawn.size + 1, ROWS))
            buckets = runs.mixed(buckets + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            whole = [runs.run_hash(runs.running(w), bounds[some], bounds[some + 1]).view(np.int64) for w in (words, runs.mixed(words, 1))]
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(some)), pa.array(whole[0]), pa.array(whole[1]),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(buckets.ravel())),
                ],
                ["doc_id", "h1", "h2", "buckets"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return texts.mapInArrow(sketch, f"doc_id {kind}, h1 long, h2 long, buckets array<long>")


def shingles_of(batch: pa.RecordBatch, column: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, weight) for each distinct shingle of each text in a column, as ``weighted_shingles`` gives them."""
    found, before = [], 0
    for part, data, offsets in runs.pieces([batch], column):
        words, bounds = _words(data, offsets)
        idf = _running_idf(words, weights)
        size = np.minimum(SHINGLE, np.diff(bounds))
        counts = np.where(size > 0, np.diff(bounds) - size + 1, 0)
        row = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(row)) - (np.cumsum(counts) - counts)[row] + bounds[row]
        shingles = runs.run_hash(runs.running(words), at, at + size[row])
        order = np.lexsort((shingles, row))
        row, at, shingles = row[order], at[order], shingles[order]
        first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (shingles[1:] != shingles[:-1]))[: len(row)])
        times = np.diff(np.append(first, len(row)))
        row, at = row[first], at[first]
        found.append((row + before, shingles[first], times * (idf[at + size[row]] - idf[at]) / size[row]))
        before += len(part)
    return tuple(map(np.concatenate, zip(*found)))


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity is high enough. Many pairs are compared at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in runs.pieces(batches, "text_a"):
            (row_a, a, wa), (row_b, b, wb) = (shingles_of(batch, side, weights.value) for side in ("text_a", "text_b"))
            keys = (runs.mixed(shingles + row.astype(np.uint64) * np.uint64(runs.BASE)) for row, shingles in ((row_a, a), (row_b, b)))
            _, at, bt = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            total = np.bincount(row_a, wa, len(batch)) + np.bincount(row_b, wb, len(batch))
            common = np.bincount(row_a[at], np.minimum(wa[at], wb[bt]), len(batch))
            yield batch.select(["a", "b"]).filter(pa.array(common >= similarity * (total - common)))

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return pairs.join(a, "a").join(b, "b").mapInArrow(compare, f"a {kind}, b {kind}")


def shingle_counts(texts: DataFrame, weights, bits: int = ORDER_BITS) -> np.ndarray:
    """In how many texts the shingles of each slot occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for part, _, _ in runs.pieces(batches):
            counts += np.bincount((shingles_of(part, "text", weights.value)[1] >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        slots = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(slots), pa.array(counts[slots])], ["slot", "texts"])

    found = texts.select("text").mapInArrow(count, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[found["slot"].to_numpy()] = found["texts"].to_numpy()
    return counts


def centrality(texts: DataFrame, weights, counts) -> DataFrame:
    """(doc_id, rank): how common a text's shingles are on average. The least edited of many copies ranks highest."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in runs.pieces(batches):
            row, shingles, weight = shingles_of(part, "text", weights.value)
            common = np.log(counts.value[shingles >> np.uint64(64 - ORDER_BITS)])
            ranks = np.bincount(row, weight * common, len(part)) / np.bincount(row, weight, len(part))
            yield pa.record_batch([part.column("doc_id"), pa.array(ranks)], ["doc_id", "rank"])

    return texts.mapInArrow(rank, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, rank double")


def candidates(texts: DataFrame, weights, counts, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of texts from different groups that can be similar enough.

    texts: doc_id, text and group. Shingles have one order, rare ones first. What
    two texts have in common begins at their first common shingle, so its weight is at most
    what either text has from there on. Only shingles that can be the first are joined.
    """
    # Sums of weights can differ in their last digits.
    least = similarity - 1e-4

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in runs.pieces(batches):
            row, shingles, weight = shingles_of(part, "text", weights.value)
            order = np.lexsort((shingles, counts.value[shingles >> np.uint64(64 - ORDER_BITS)], row))
            row, shingles, weight = row[order], shingles[order], weight[order]
            total = np.bincount(row, weight, len(part))
            before = np.cumsum(weight) - weight - (np.cumsum(total) - total)[row]
            first = np.flatnonzero(before <= (1 - least) * total[row])
            row = row[first]
            yield pa.record_batch(
                [
                    part.column("doc_id").take(pa.array(row)), part.column("group").take(pa.array(row)),
                    pa.array(shingles[first].view(np.int64)), pa.array(total[row]), pa.array(total[row] - before[first]),
                ],
                ["doc_id", "group", "shingle", "total", "rest"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    posts = texts.select("doc_id", "group", "text").mapInArrow(
        rarest, f"doc_id {kind}, group {kind}, shingle long, total double, rest double"
    )
    posts = tables.written(posts, "rare_shingles")
    mixed = posts.groupBy("shingle").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).where(F.col("g1") < F.col("g2"))
    posts = tables.written(posts.join(mixed.select("shingle"), "shingle"), "shared_shingles")
    a, b = posts.alias("a"), posts.alias("b")
    possible = F.least("a.rest", "b.rest") >= least / (1 + least) * (F.col("a.total") + F.col("b.total"))
    either = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.doc_id") > F.col("b.doc_id")) & (F.col("a.group") != F.col("b.group"))
    return a.join(b, either & possible).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (doc_id, group) after those that the links (a, b) connect have become one."""
    group_of = groups.select(F.col("doc_id").alias("a"), F.col("group").alias("ga"))
    links = tables.written(links, "similar").join(group_of, "a").join(group_of.toDF("b", "gb"), "b")
    roots = components(links.select(F.col("ga").alias("a"), F.col("gb").alias("b"))).withColumnRenamed("node", "group")
    groups = groups.join(roots, "group", "left").select("doc_id", F.coalesce("root", "group").alias("group"))
    return tables.written(groups, "groups")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id): for each id, the smallest id among its near duplicates, their near duplicates, and so on.

    docs: doc_id and text; other columns are not used. Texts with the same words
    are copies of each other, whatever their case and punctuation. Null, empty and
    wordless texts resemble nothing and have their own id as class. Rows without
    a doc_id are left out; an id that is repeated has one row.
    """
    weights = docs.sparkSession.sparkContext.broadcast(word_weights(docs))
    sketched = tables.written(sketches(docs, weights), "sketches")
    # Of texts with the same words, one takes part in the search.
    originals = sketched.groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    originals = tables.written(originals, "originals")
    members = originals.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    members = tables.written(members.join(shared.select("bucket"), "bucket"), "buckets")
    texts = docs.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
    texts = tables.written(texts, "texts")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(texts, weights))
    ranks = tables.written(centrality(texts, weights, counts), "ranks")
    groups = ranks.select("doc_id", F.col("doc_id").alias("group"))
    pivots = members.join(ranks, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("rank", "doc_id")).alias("pivot"))
    pivots = tables.written(pivots, "pivots")
    pairs = members.join(pivots, "bucket").where(F.col("doc_id") != F.col("pivot"))
    pairs = pairs.select(F.greatest("doc_id", "pivot").alias("a"), F.least("doc_id", "pivot").alias("b")).distinct()
    groups = merged(groups, similar_pairs(pairs, texts, weights, similarity))
    left = members.join(pivots, "bucket").where(F.col("doc_id") != F.col("pivot")).join(groups, "doc_id")
    mixed = left.groupBy("bucket").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).where(F.col("g1") < F.col("g2"))
    left = tables.written(left.join(mixed.select("bucket"), "bucket").select("doc_id", "group").distinct(), "left")
    pairs = tables.written(candidates(texts.join(left, "doc_id"), weights, counts, similarity), "candidates")
    groups = merged(groups, similar_pairs(pairs, texts, weights, similarity))
    copies = sketched.select("doc_id", "h1", "h2").join(originals.select("h1", "h2", F.col("doc_id").alias("original")), ["h1", "h2"])
    classes = copies.join(groups.withColumnRenamed("doc_id", "original"), "original", "left")
    classes = classes.select("doc_id", F.coalesce("group", "original").alias("class_id"))
    ids = docs.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return ids.join(classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the smallest id in its class of near duplicates (its own, if it stands alone)."""
    return near_duplicates(tables.read(spark, root, "documents"))
