"""Remove passages that another document already has, by doubling the length of repeated windows.

A run of fifty words can only repeat where its half does. The first level looks
for runs of twenty-five words that occur in two documents; only these are
extended to twice the length and compared again. A longer repeat consists of
windows of fifty words, so no further level would remove more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.llm import repeats, runs, tables

WINDOW = 50

# Words are separated by ASCII white space.
WORD_BYTES = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and where each text's words begin."""
    starts, ends, bounds = runs.words(data, offsets, WORD_BYTES)
    return runs.word_hashes(data, starts, ends), bounds


def _extended(docs: DataFrame, left: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, h1, h2): every full window of the contexts in ``left``, hashed to 128 bits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in runs.pieces(batches):
            words, bounds = word_symbols(data, offsets)
            texts, firsts, lasts = batch.column("contexts").value_parent_indices(), *batch.column("contexts").flatten().flatten()
            texts, firsts, lasts = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (texts, firsts, lasts))
            counts = lasts - firsts + 1
            row = np.repeat(np.arange(len(counts)), counts)
            start = np.arange(len(row)) - (np.cumsum(counts) - counts)[row] + firsts[row]
            at = start + bounds[texts[row]]
            hashes = [runs.run_hash(runs.running(x), at, at + window) for x in (words, runs.mixed(words, 1))]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(texts[row])), pa.array(start.astype(np.int32)), *(pa.array(h.view(np.int64)) for h in hashes)],
                ["doc_id", "start", "h1", "h2"],
            )

    contexts = left.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("contexts"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(contexts, "doc_id").mapInArrow(scan, f"doc_id {kind}, start int, h1 long, h2 long")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, end): word ranges that windows found in a document with a smaller id cover."""
    settled, left = repeats.repeated_contexts(docs, word_symbols, window // 2, window, within=False)
    windows = tables.written(_extended(docs, left, window), "passage_windows")
    owners = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"))
    owners = tables.written(owners.where(F.col("owner") < F.col("other")).drop("other"), "passage_owners")
    later = windows.join(owners, ["h1", "h2"]).where(F.col("doc_id") > F.col("owner"))
    return settled.unionByName(later.select("doc_id", "start", (F.col("start") + window).alias("end")))


CUT = T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long")


@F.arrow_udf(CUT)
def _without(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """The words outside the passages, joined by single spaces."""
    rows = []
    for text, found in zip(texts, passages):
        words = (text.as_py() or "").encode().split()
        kept = words
        if found.is_valid:
            cut = np.zeros(len(words) + 1, np.int64)
            starts, ends = (x.to_numpy(zero_copy_only=False) for x in found.values.flatten())
            np.add.at(cut, starts, 1)
            np.add.at(cut, ends, -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(cut[:-1]) == 0)]
        rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    columns = list(zip(*rows)) or [[]] * 3
    return pa.StructArray.from_arrays(
        [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
        ["text", "n_words", "n_removed"],
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the passages of ``window`` words or more that a document with a smaller id has too.

    docs: doc_id, text and any other columns, which stay (n_words and n_removed
    are replaced). The words left are joined by single spaces; a null text
    becomes an empty one. All windows are judged on the texts as given. Rows that
    repeat a doc_id must be copies; like rows without one, they take nothing from
    each other.
    """
    docs = docs.drop("n_words", "n_removed")
    found, cut = tables.unused(docs, "passages"), tables.unused(docs, "cut")
    passages = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias(found))
    rows = docs.join(passages, "doc_id", "left").withColumn(cut, _without("text", found))
    kept = [F.col(f"{cut}.text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return rows.select(*kept, f"{cut}.n_words", f"{cut}.n_removed")


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, those removed as repeated passages, and a digest of the text left."""
    docs = drop_repeated_passages(tables.read(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
