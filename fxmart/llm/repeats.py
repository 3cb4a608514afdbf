"""Where texts repeat a run of symbols that another text, or an earlier place, already holds.

Hashing every window of every text would shuffle more than the corpus itself.
Windows are reached in two levels instead:

* Among all runs of the short length inside a window, the one with the least
  hash is the window's anchor. Equal windows have equal anchors, and neighbouring
  windows mostly share theirs, so there are few anchors.
* Only where an anchor occurs again can a window repeat. There, the stretch of
  text that all windows of the anchor cover (its context) is compared first: equal
  contexts settle all their windows at once. What is left are the contexts that
  differ, at the borders of what was copied; their windows need comparing one by one.

Only one occurrence of each context goes on to that last step, so a passage that
a third of all documents share costs it no more than a passage shared by two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm import runs, tables

# Anchors are ordered by their hash's upper bits, then by place, which has the lower ones.
PLACE = (1 << 31) - 1

#: Takes texts end to end with their offsets; gives the numbers of their symbols, and where each text's begin.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def anchors(values: np.ndarray, bounds: np.ndarray, short: int, width: int) -> tuple[np.ndarray, ...]:
    """(text, anchor hash, context hash, first window, last window) for each anchor of the texts' windows."""
    starts, text = runs.first_fit(bounds, width)
    if not len(starts):
        return text, text, text, text, text
    sums = runs.running(values)
    at = np.arange(len(values) - short + 1)
    hashes = runs.run_hash(sums, at, at + short)
    ordered = (hashes & np.uint64(~PLACE & 0xFFFFFFFFFFFFFFFF)) | at.astype(np.uint64)
    chosen = (runs.sliding_least(ordered, width - short + 1)[starts] & np.uint64(PLACE)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    contexts = runs.run_hash(sums, starts[first], starts[last] + width)
    base = bounds[text[first]]
    return text[first], hashes[chosen[first]], contexts, starts[first] - base, starts[last] - base


def anchor_table(docs: DataFrame, symbols: Symbols, short: int, width: int) -> DataFrame:
    """(doc_id, anchor, context, first, last): the anchors of all texts with an id."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in runs.pieces(batches):
            text, anchor, context, first, last = anchors(*symbols(data, offsets), short, width)
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(text)), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)),
                    pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                ],
                ["doc_id", "anchor", "context", "first", "last"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return texts.mapInArrow(scan, f"doc_id {kind}, anchor long, context long, first int, last int")


def repeated_contexts(docs: DataFrame, symbols: Symbols, short: int, width: int, within: bool) -> tuple[DataFrame, DataFrame]:
    """What is settled, and what is left to compare.

    within: whether an earlier place in the same document counts; else only documents with a smaller id do.

    The first table (doc_id, start, end) has stretches that occur earlier as a
    whole. The second (doc_id, anchor, first, last, alike) has the first occurrence
    of each context whose anchor also stands in other contexts, and how many those are.
    """
    found = anchor_table(docs, symbols, short, width)
    place = F.struct("doc_id", "first") if within else F.col("doc_id")
    # Written, so that the joins below shuffle both sides themselves and can split a very common anchor.
    again = tables.written(found.groupBy("anchor").count().where(F.col("count") > 1).select("anchor"), "anchors")
    hits = tables.written(found.join(again, "anchor"), "contexts")
    earliest = tables.written(hits.groupBy("context").agg(F.min(place).alias("earliest")), "earliest_contexts")
    hits = hits.join(earliest, "context")
    settled = hits.where(place > F.col("earliest")).select("doc_id", F.col("first").alias("start"), (F.col("last") + width).alias("end"))
    firsts = tables.written(hits.where(place == F.col("earliest")).select("doc_id", "anchor", "first", "last"), "first_contexts")
    alike = tables.written(firsts.groupBy("anchor").agg(F.count("*").alias("alike")).where(F.col("alike") > 1), "alike")
    return settled, firsts.join(alike, "anchor")
