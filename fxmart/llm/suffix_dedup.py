"""Remove byte strings that occur earlier in the corpus, found by sorting suffixes.

``repeats`` narrows the corpus down to stretches that share an anchor but differ
around it. These are cut into blocks of ten bytes, aligned with the anchor, so
that equal strings are cut alike. A suffix order of the blocks puts equal runs of
nine blocks next to each other, and the bytes of these are compared.

The suffix order is built by grouping. A suffix's longest Lyndon prefix decides
its group; groups are found from the greatest to the least by pointers to the
previous smaller suffix, and each group's own order then follows from the
suffixes already placed. No suffix is renamed, and no smaller problem solved.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.llm import repeats, runs, tables

LENGTH = 100
ANCHOR = 20
BLOCK = 10

# Stretches sorted together in one task, and how many with one anchor may be among them.
TOGETHER, MOST_ALIKE = 20_000, 5_000


def suffix_order(text: list[int]) -> list[int]:
    """Where the suffixes of ``text`` begin, in lexicographic order. The last symbol must be less than all others."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    group, size = [0] * n, Counter()  # a group's number is its first place in the order
    for place, i in enumerate(order):
        group[i] = group[order[place - 1]] if place and text[i] == text[order[place - 1]] else place
        size[group[i]] += 1
    place_of = [0] * n
    for place, i in enumerate(order):
        place_of[i] = place
    smaller = [-1] * n  # the previous suffix of a lesser group

    end = n
    while end:
        current = group[order[end - 1]]
        extended: Counter = Counter()  # suffix -> how often this group's prefix follows its own
        for i in sorted(order[current:end]):
            j = i - 1
            while j >= 0 and group[j] >= current:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                extended[j] += 1
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in extended.items():
            moves[-times, group[j]].append(j)
        for (_, old), members in sorted(moves.items()) if len(moves) > 1 else moves.items():
            if len(members) == size[old]:
                continue
            size[old] -= len(members)
            new = old + size[old]
            size[new] = len(members)
            for place, j in enumerate(members, new):  # to the end of the old group
                other, freed = order[place], place_of[j]
                order[place], order[freed] = j, other
                place_of[j], place_of[other] = place, freed
                group[j] = new
        end = current

    free, placed = {g: g for g in size}, [False] * n
    order[0], placed[n - 1] = n - 1, True
    for place in range(n):
        i = order[place] - 1
        while i >= 0 and not placed[i]:
            order[free[group[i]]], placed[i] = i, True
            free[group[i]] += 1
            i = smaller[i]
    return order


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte is a symbol."""
    return runs.BYTE_VALUES[data], offsets


def stretches(docs: DataFrame, left: DataFrame, length: int, anchor: int) -> DataFrame:
    """``left`` with the bytes of each context, and how many of them stand before the first aligned block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in runs.pieces(batches):
            sums, rows = runs.running(runs.BYTE_VALUES[data]), []
            for doc, base, contexts in zip(batch.column("doc_id").to_pylist(), offsets.tolist(), batch.column("contexts").to_pylist()):
                for c in contexts:
                    at = np.arange(base + c["last"], base + c["first"] + length - anchor + 1)
                    hashes = runs.run_hash(sums, at, at + anchor).view(np.int64)
                    place = c["last"] - c["first"] + int(np.argmax(hashes == c["anchor"]))
                    cut = data[base + c["first"] : base + c["last"] + length].tobytes()
                    rows.append((doc, c["anchor"], c["first"], c["alike"], place % BLOCK, cut))
            columns = list(zip(*rows)) or [[]] * 6
            types = (batch.column("doc_id").type, pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "anchor", "first", "alike", "skip", "stretch"])

    contexts = left.groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "first", "last", "alike")).alias("contexts"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, anchor long, first int, alike long, skip int, stretch binary"
    return docs.select("doc_id", "text").join(contexts, "doc_id").mapInArrow(scan, schema)


def later_starts(rows: list[tuple[tuple, int, bytes]], length: int) -> list[np.ndarray]:
    """For each stretch (place, skip, bytes), where strings begin in it that begin at an earlier place in another or the same.

    A place is (document, first byte). Strings of equal bytes share all blocks that they hold whole.
    """
    numbers: dict[bytes, int] = {}
    text, owner, begin = [], [], []
    for row, (_, skip, data) in enumerate(rows):
        starts = range(skip, len(data) - BLOCK + 1, BLOCK)
        text += [numbers.setdefault(data[b : b + BLOCK], len(numbers) + 2) for b in starts] + [1]
        owner += [row] * (len(starts) + 1)
        begin += [*starts, len(data)]
    text.append(0)
    whole = length // BLOCK - 1
    later = [np.zeros(max(0, len(data) - length + 1), bool) for _, _, data in rows]

    def compare(run: list[int]) -> None:
        first: dict[bytes, tuple] = {}
        places = []
        for i in run:
            (doc, base), _, data = rows[owner[i]]
            for start in range(max(0, begin[i] - BLOCK + 1), min(begin[i], len(data) - length) + 1):
                string, place = data[start : start + length], (doc, base + start)
                places.append((string, place, owner[i], start))
                if string not in first or place < first[string]:
                    first[string] = place
        for string, place, row, start in places:
            if place > first[string]:
                later[row][start] = True

    run: list[int] = []
    for i in suffix_order(text):
        if i + whole >= len(text) or owner[i] != owner[i + whole - 1] or text[i + whole - 1] == 1:
            continue
        if run and text[i : i + whole] != text[run[0] : run[0] + whole]:
            if len(run) > 1:
                compare(run)
            run = []
        run.append(i)
    if len(run) > 1:
        compare(run)
    return later


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """(first, end) of what strings at the marked starts cover; neighbouring ones together."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], starts, [False]]).astype(np.int8)))
    return [(int(a), int(b) - 1 + length) for a, b in zip(edges[::2], edges[1::2])]


def repeated_bytes(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, start, end): byte ranges that strings of ``length`` bytes cover which also begin earlier."""
    settled, left = repeats.repeated_contexts(docs, byte_symbols, anchor, length, within=True)
    cuts = tables.written(stretches(docs, left, length, anchor), "stretches")
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, start int, end int"

    def sort_suffixes(rows: pd.DataFrame) -> pd.DataFrame:
        stretches = list(zip(zip(rows["doc_id"], rows["first"]), rows["skip"], rows["stretch"]))
        found = [
            (doc, base + a, base + b)
            for ((doc, base), _, _), starts in zip(stretches, later_starts(stretches, length))
            for a, b in _spans(starts, length)
        ]
        return pd.DataFrame(found, columns=["doc_id", "start", "end"])

    few = cuts.where(F.col("alike") <= MOST_ALIKE)
    parts = 1 + few.count() // TOGETHER
    ordered = few.groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInPandas(sort_suffixes, result)

    # An anchor with very many contexts is too much for one task: its strings are compared by 128-bit hashes.
    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in runs.pieces(batches, "stretch"):
            at, row = runs.first_fit(offsets, length)
            values = runs.BYTE_VALUES[data]
            hashes = [runs.run_hash(runs.running(x), at, at + length).view(np.int64) for x in (values, runs.mixed(values, 1))]
            starts = at - offsets[row] + batch.column("first").to_numpy()[row]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(starts.astype(np.int32)), *map(pa.array, hashes)]
            yield pa.record_batch(columns, ["doc_id", "start", "h1", "h2"])

    many = cuts.where(F.col("alike") > MOST_ALIKE).select("doc_id", "first", "stretch")
    strings = many.mapInArrow(hash_strings, f"doc_id {kind}, start int, h1 long, h2 long")
    place = F.struct("doc_id", "start")
    firsts = strings.groupBy("h1", "h2").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    firsts = tables.written(firsts.where(F.col("earliest") < F.col("latest")).drop("latest"), "first_strings")
    hashed = strings.join(firsts, ["h1", "h2"]).where(place > F.col("earliest"))
    hashed = hashed.select("doc_id", "start", (F.col("start") + length).alias("end"))
    return settled.unionByName(ordered).unionByName(hashed)


CUT = T.StructType().add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")


@F.arrow_udf(CUT)
def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The bytes outside the ranges."""
    rows = []
    for text, found in zip(texts, ranges):
        data = (text.as_py() or "").encode()
        kept, removed, spans = data, 0, 0
        if found.is_valid:
            change = np.zeros(len(data) + 1, np.int64)
            starts, ends = (x.to_numpy(zero_copy_only=False) for x in found.values.flatten())
            np.add.at(change, starts, 1)
            np.add.at(change, ends, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept, removed = np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum())
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        rows.append((kept, len(data), removed, spans))
    columns = list(zip(*rows)) or [[]] * 4
    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
    return pa.StructArray.from_arrays(arrays, CUT.names)


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with kept (the UTF-8 bytes left of the text), n_bytes, n_removed and n_spans (stretches removed).

    A byte goes if a string of ``length`` bytes covers it that also begins earlier: in
    a document with a smaller id, or further up in the same one. Strings never
    span two documents and are judged on the texts as given. What is left can begin
    or end inside a character, so it is binary.

    docs: doc_id, text and any other columns, which stay (those four are
    replaced). A null text has no bytes. Rows that repeat a doc_id must be copies
    and count as one document; rows without one stay whole.
    """
    docs = docs.drop(*CUT.names)
    found, cut = tables.unused(docs, "ranges"), tables.unused(docs, "cut")
    ranges = repeated_bytes(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias(found))
    rows = docs.join(ranges, "doc_id", "left").withColumn(cut, _without("text", found))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], f"{cut}.*")


def suffix_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its bytes, those removed as repeats, in how many stretches, and a digest of the rest."""
    docs = drop_repeated_bytes(tables.read(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
