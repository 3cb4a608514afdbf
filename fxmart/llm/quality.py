"""Grade documents by an ordinal regression on hashed text, and keep those likely to be good.

Ratings are ordered: 0 is toxic, 1 is of low quality, 2 is good. One set of
weights gives a document's score; two ordered thresholds turn it into the
probability of each grade (the cumulative link model), so that all ratings
train the same weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import runs, tables
from fxmart.llm.decontaminate import LOWER, WORD_BYTES
from fxmart.llm.passage_dedup import WORD_BYTES as TOKEN_BYTES

GRADES = 3
BITS = 18

# Ratings to learn from, at most; the weights change little beyond a few thousand.
RATED_SAMPLE = 10_000

# A feature gets a weight if its share differs between good and other documents by this many standard errors.
LEAST_Z = 6.0

# The shape of a token: letters become A or a, digits 0, other signs stay.
SHAPE = np.array(
    [ord("a") if b >= 0x80 or chr(b).islower() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b for b in range(256)],
    np.uint8,
)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once: what occurs in each text, and what makes up a tenth of it.

    Features are words in lower case, shapes of tokens with repeated signs taken
    together (``Word,`` is ``Aa,``), and whether a token repeats the one before.
    """
    starts, ends, bounds = runs.words(data, offsets, TOKEN_BYTES)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    tokens = runs.word_hashes(data, starts, ends)
    shape = SHAPE[data]
    changes = np.diff(shape, prepend=0) != 0
    changes[starts] = True
    place = np.concatenate([[0], np.cumsum(changes)])
    shapes = runs.word_hashes(shape[changes], place[starts], place[ends])
    again = np.flatnonzero((tokens[1:] == tokens[:-1]) & (text[1:] == text[:-1]))
    w_starts, w_ends, w_bounds = runs.words(data, offsets, WORD_BYTES)
    words = runs.word_hashes(LOWER[data], w_starts, w_ends)
    w_text = np.repeat(np.arange(len(offsets) - 1), np.diff(w_bounds))
    hashes = np.concatenate([runs.mixed(words, 1), runs.mixed(shapes, 2), np.zeros(len(again), np.uint64)])
    owner = np.concatenate([w_text, text, text[again]])
    found, counts = np.unique((owner << BITS) | (hashes >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
    owner, slot = found >> BITS, found & ((1 << BITS) - 1)
    many = counts * 10 >= np.diff(bounds)[owner]
    often = (runs.mixed(slot[many].astype(np.uint64), 3) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.concatenate([owner, owner[many]]), np.concatenate([slot, often])


@dataclass
class GradeModel:
    """Weights of the hashed features, and the scores at which one grade passes into the next."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """The probability of grade 1 or more, and of grade 2, for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit(text: np.ndarray, feature: np.ndarray, grades: np.ndarray, steps: int = 400, decay: float = 1e-3) -> GradeModel:
    """Fit the model to rated texts by gradient steps; ``text`` and ``feature`` are pairs from ``features``."""
    good = grades == GRADES - 1
    weights, thresholds = np.zeros(1 << BITS), np.array([-3.0, -2.0])
    if good.all() or not good.any():  # nothing to tell apart
        return GradeModel(weights, thresholds)
    share = np.bincount(feature[good[text]], minlength=1 << BITS) / good.sum()
    useful = np.zeros(1 << BITS, bool)
    for grade in set(grades[~good].tolist()):
        n = (grades == grade).sum()
        other = np.bincount(feature[(grades == grade)[text]], minlength=1 << BITS) / n
        both = (share * good.sum() + other * n) / (good.sum() + n)
        error = np.sqrt(np.maximum(both * (1 - both), 0) * (1 / good.sum() + 1 / n)) + 1e-9
        useful |= (np.abs(share - other) > LEAST_Z * error) & (other * n >= 5)
    used = useful[feature]
    text, feature = text[used], feature[used]
    slots, feature = np.unique(feature, return_inverse=True)
    w, speed = np.zeros(len(slots)), np.full(len(slots), 1e-8)
    speed_t = np.full(2, 1e-8)
    above = np.stack([grades >= 1, grades >= 2], axis=1)
    for _ in range(steps):
        scores = np.bincount(text, weights=w[feature], minlength=len(grades))
        p = GradeModel(w, thresholds).at_least(scores)
        # The likelihood of a grade is the difference of two neighbouring tail probabilities.
        tails = np.column_stack([np.ones(len(grades)), p, np.zeros(len(grades))])
        rows = np.arange(len(grades))
        likelihood = np.maximum(tails[rows, grades] - tails[rows, grades + 1], 1e-9)
        slope = np.column_stack([np.zeros(len(grades)), p * (1 - p), np.zeros(len(grades))])
        lower, upper = slope[rows, grades] / likelihood, slope[rows, grades + 1] / likelihood
        by_threshold = np.array([np.sum(np.where(grades == k + 1, -lower, 0) + np.where(grades == k, upper, 0)) for k in range(2)])
        gradient = np.bincount(feature, weights=(lower - upper)[text], minlength=len(slots)) / len(grades) - decay * w
        speed += gradient**2
        w += 0.3 * gradient / np.sqrt(speed)
        by_threshold /= len(above)
        speed_t += by_threshold**2
        thresholds = thresholds + 0.3 * by_threshold / np.sqrt(speed_t)
        thresholds[1] = max(thresholds[1], thresholds[0] + 0.01)
    weights[slots] = w
    return GradeModel(weights, thresholds)


def train(docs: DataFrame, labels: DataFrame, sample: int = RATED_SAMPLE) -> GradeModel:
    """Fit the model to documents with ratings; of more than ``sample``, to those whose hashed ids are least.

    labels: doc_id, quality and toxic (0 or 1). Rows with a null among them and
    documents without ratings are left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = labels.dropna(subset=["doc_id", "quality", "toxic"]).select("doc_id", grade.alias("grade"))
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in runs.pieces(batches):
            text, feature = features(data, offsets)
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(len(offsets))).astype(np.int32)
            packed = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature[order].astype(np.int32)))
            yield pa.record_batch([batch.column("grade"), packed], ["grade", "features"])

    rows = docs.select("doc_id", "text").join(rated, "doc_id").select("grade", "text").mapInArrow(of, "grade int, features array<int>")
    found = rows.toArrow().combine_chunks()
    lists = found.column("features").combine_chunks()
    text = lists.value_parent_indices().to_numpy().astype(np.int64)
    return fit(text, lists.flatten().to_numpy().astype(np.int64), found.column("grade").to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """``docs`` with expected_grade (0 to 2), p_good, and keep: whether p_good is at least ``least``.

    docs: text and any other columns, which stay (those three are replaced). Null
    and empty texts have no features, so they get the grade of a text about which
    nothing is known. Repeated rows are graded alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def tails(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in runs.pieces([pa.record_batch([texts], ["text"])]):
                text, feature = features(data, offsets)
                scores.append(np.bincount(text, weights=sent.value.weights[feature], minlength=len(offsets) - 1))
            p = sent.value.at_least(np.concatenate(scores))
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1, dtype=np.int32) * 2), pa.array(p.ravel()))

    docs = docs.drop("expected_grade", "p_good", "keep")
    column = tables.unused(docs, "tails")
    middling, good = F.get(column, 0), F.get(column, 1)
    return docs.withColumn(column, tails("text")).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        (middling + good).alias("expected_grade"), good.alias("p_good"), (good >= least).alias("keep"),
    )


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its expected grade, the probability that it is good, and whether to keep it."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return grade(docs, train(docs, tables.read(spark, root, "labels"))).drop("text")
