"""Find benchmark items inside training documents, by a prefix-filtered join of word shingles.

A document is contaminated if it holds a window of an item: ten words in a row,
or all words of a shorter item. A window can only occur where its rarest shingle
of three words does, so that one shingle stands for the window in the join:

1. count how often each shingle of the benchmark occurs in the corpus;
2. keep each window's rarest shingle, and its place in the window;
3. join these with their occurrences in documents; the place gives where the
   window would begin, which must leave it inside the document;
4. compare all words of the window.

Both passes over the documents look up shingles in a bit map of fixed size, so
little more than real occurrences leaves the scan, however large the corpus is.
A bit map that fills up for a very large benchmark costs time, never a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import runs, tables

WINDOW, SHINGLE = 10, 3

MAP_BITS = 22  # half a megabyte

# Words are digits, letters without accents, and everything outside ASCII.
WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's begin."""
    starts, ends, bounds = runs.words(data, offsets, WORD_BYTES)
    return runs.word_hashes(LOWER[data], starts, ends), bounds


def item_windows(items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """(item_id, words, size, shingles): word hashes of each window of each item, and those of its shingles."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in runs.pieces(batches):
            hashes, bounds = _hashed_words(data, offsets)
            sums = runs.running(hashes)
            rows = []
            for item, begin, end in zip(batch.column("item_id").to_pylist(), bounds, bounds[1:]):
                width = min(window, int(end - begin))
                size = min(shingle, width)
                for start in range(begin, end - width + 1) if width else ():
                    at = np.arange(start, start + width - size + 1)
                    rows.append((item, hashes[start : start + width].view(np.int64), size, runs.run_hash(sums, at, at + size).view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64())))],
                ["item_id", "words", "size", "shingles"],
            )

    named = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    return named.mapInArrow(of, "item_id string, words array<long>, size int, shingles array<long>")


def _bit_map(hashes: DataFrame, bits: int = MAP_BITS) -> np.ndarray:
    """A table of 2**bits flags: which top bits the numbers in the only column have. Its size is fixed."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - bits)
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))
    groups = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("group")).agg(F.bit_or(flag).alias("flags"))
    flags = np.zeros(1 << (bits - 6), np.int64)
    for group, value in groups.toLocalIterator():
        flags[group] = value
    return np.unpackbits(flags.view(np.uint8), bitorder="little").view(bool)


def _shingle_scan(docs: DataFrame, wanted: DataFrame, emit: Callable, schema: str) -> DataFrame:
    """Run ``emit(batch, words, bounds, places, shingles)`` on each piece of the documents.

    wanted: (shingle, size). ``places`` are the words at which shingles begin that pass the bit map.
    """
    sizes = sorted(r[0] for r in wanted.select("size").distinct().collect())  # 1 to 3
    flags = docs.sparkSession.sparkContext.broadcast(_bit_map(wanted.select("shingle")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in runs.pieces(batches):
            words, bounds = _hashed_words(data, offsets)
            sums, places, shingles = runs.running(words), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for size in sizes:
                at, _ = runs.first_fit(bounds, size)
                hashes = runs.run_hash(sums, at, at + size)
                passed = flags.value[hashes >> np.uint64(64 - MAP_BITS)]
                places.append(at[passed])
                shingles.append(hashes[passed])
            yield emit(batch, words, bounds, np.concatenate(places), np.concatenate(shingles))

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def shingle_counts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(shingle, count): occurrences in all documents of the shingles in ``wanted`` (and of a few others)."""

    def emit(batch, words, bounds, places, shingles):
        values, counts = np.unique(shingles, return_counts=True)
        return pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "count"])

    return _shingle_scan(docs, wanted, emit, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))


def rarest_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the shingle that the corpus has least often, and its offset in the window."""
    numbered = windows.withColumn("window", F.monotonically_increasing_id())
    shingles = numbered.select("window", "size", F.posexplode("shingles").alias("offset", "shingle"))
    counts = shingle_counts(docs, windows.select(F.explode("shingles").alias("shingle"), "size"))
    rarest = shingles.join(counts, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)), "offset", "shingle")).alias("rarest")
    )
    return numbered.join(rarest, "window").select("item_id", "words", "size", "rarest.offset", "rarest.shingle")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated): one row for each row of ``docs``.

    docs: doc_id and text; items: item_id and text; other columns are not used.
    ``n_hit`` counts words inside any occurrence of a window, ``items`` lists the
    ids (as strings, sorted) of the items with a window in the document. Null
    and empty texts have no words, and items without words or id never occur.
    Repeated documents are each judged, and repeated items are listed once.
    """
    # Written once, since the numbers given to windows must stay the same.
    windows = tables.written(item_windows(items, window), "item_windows")
    prefixes = tables.written(rarest_shingles(docs, windows), "item_prefixes")

    def emit(batch, words, bounds, places, shingles):
        order = np.argsort(places, kind="stable")
        places, shingles = places[order], shingles[order]
        text = np.searchsorted(bounds, places, "right") - 1
        begins, ends = np.maximum(places - window + 1, bounds[text]), np.minimum(places + window, bounds[text + 1])
        hits = pa.StructArray.from_arrays(
            [
                pa.array(shingles.view(np.int64)),
                pa.array((places - bounds[text]).astype(np.int32)),
                pa.array((places - begins).astype(np.int32)),
                pa.array([words[a:b].view(np.int64) for a, b in zip(begins, ends)], pa.list_(pa.int64())),
            ],
            ["shingle", "place", "before", "around"],
        )
        hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(places, bounds).astype(np.int32)), hits)
        return pa.record_batch([batch.column("doc_id"), pa.array(np.diff(bounds)), hits], ["doc_id", "n_words", "hits"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, hits array<struct<shingle:long,place:int,before:int,around:array<long>>>"
    scanned = _shingle_scan(docs, prefixes.select("shingle", "size"), emit, schema)
    scanned = tables.written(scanned.withColumn("row", F.monotonically_increasing_id()), "shingle_hits")

    start, width = F.col("place") - F.col("offset"), F.size("words")
    found = (
        scanned.select("row", "n_words", F.inline("hits"))
        .join(prefixes, "shingle")
        .where((start >= 0) & (start + width <= F.col("n_words")))
        .where(F.slice("around", F.col("before") - F.col("offset") + 1, width) == F.col("words"))
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("items"),
            F.collect_set(F.struct(start.alias("start"), width.alias("width"))).alias("spans"),
        )
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["width"] - 1)))
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words",
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("items").isNotNull().alias("contaminated"),
    )


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, those that benchmark items account for, and the items found."""
    found = find_contamination(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
