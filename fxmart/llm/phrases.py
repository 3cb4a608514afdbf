"""Find phrases whose words occur together more often than chance explains.

Texts are parsed into chunks before anything is counted. A chunk ends wherever
two neighbouring words have a hash of a certain form, and the next one begins with
the same words, as many as it takes for every phrase to lie whole in some chunk. Cuts
depend on the words alone, so a passage that many documents share falls into
the same chunks everywhere. Distinct chunks form a dictionary with the number of
times each was met, and phrases are counted inside the dictionary by that weight.
A phrase inside an overlap belongs to the earlier chunk.

A phrase occurs at most as often as its parts. Words are counted first, then ever
longer phrases, and only where both phrases inside that are one word shorter may
be frequent. A filter of fixed size tells: it passes some rare ones and never stops
a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmart.llm import runs, tables

BREAKS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
LINE, SPACE = 10, 32

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IS_WORD = ~np.isin(np.arange(256), list(BREAKS + SPACES))

# One pair of words in so many ends a chunk.
CHUNK_WORDS = 16

# Bytes of chunks whose phrases are counted together before they are shuffled.
COUNTED_TOGETHER = 8 << 20

# Bits of the filter for frequent phrases: 8 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 26

# Parts of a language that are ranked apart before the best of all are ranked.
RANKED_APART = 256


def _parts(batches: Iterable[pa.RecordBatch], overlap: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, bool]]:
    """Languages, bytes and offsets of some texts at a time, and whether they continue a text.

    A very long text comes in parts that overlap by some words.
    """
    for batch, data, offsets in runs.pieces(batches):
        if len(offsets) > 2 or len(data) < 2 * runs.PIECE:
            yield batch.column("lang"), data, offsets, False
            continue
        starts, ends, _ = runs.words(data, offsets, IS_WORD)
        word, begin = 0, 0
        while word < len(starts):
            last = max(int(np.searchsorted(ends, begin + runs.PIECE, "right")) - 1, word + overlap)
            stop = starts[last + 1] if last + 1 < len(starts) else len(data)
            yield batch.column("lang"), data[begin:stop], np.array([0, stop - begin]), word > 0
            if last + 1 >= len(starts):
                break
            word = last + 1 - overlap
            begin = int(starts[word])


def _chunks(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, continued: bool, overlap: int) -> pa.RecordBatch:
    """The chunks of some texts, each of which ends with a break: lang, chunk, later (whether it begins with an overlap).

    In a chunk every word is followed by one byte, a line end where a break comes before the next word.
    """
    data = LOWER[data]
    starts, ends, first = runs.words(data, offsets, IS_WORD)
    breaks = np.concatenate([[0], np.cumsum(IS_BREAK[data], dtype=np.int32)])
    after = np.append(starts[1:], len(data))
    separator = np.where(breaks[after] > breaks[ends], LINE, SPACE).astype(np.uint8)

    hashes = runs.word_hashes(data, starts, ends)
    cut = np.zeros(len(starts), bool)
    cut[1:] = runs.mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(CHUNK_WORDS) == 0
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    for word in range(overlap):  # a chunk has more words than its overlap with the next
        early = first[:-1] + word
        cut[early[early < first[1:]]] = False
    last = np.zeros(len(starts), bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    chunk_last = np.flatnonzero(cut | last)
    if not len(chunk_last):
        return pa.record_batch({"lang": texts.slice(0, 0), "chunk": pa.array([], pa.string()), "later": pa.array([], pa.bool_())})
    later = np.concatenate([[continued], ~last[chunk_last[:-1]]])
    chunk_first = np.concatenate([[0], chunk_last[:-1] + 1 - np.where(later[1:], overlap, 0)])

    inside = IS_WORD[data]
    inside[ends] = True
    joined, token_ends = data[inside], np.cumsum(ends - starts + 1)
    joined[token_ends - 1] = separator
    begin, length = token_ends[chunk_first] - (ends - starts + 1)[chunk_first], 0
    length = token_ends[chunk_last] - begin
    stops = np.cumsum(length)
    chunk = joined[np.arange(stops[-1]) + np.repeat(begin - stops + length, length)]
    chunk[stops - 1] = LINE
    chunk_offsets = np.concatenate([[0], stops]).astype(np.int32)
    return pa.record_batch({
        "lang": texts.take(pa.array(text[chunk_last])),
        "chunk": pa.StringArray.from_buffers(len(stops), pa.py_buffer(chunk_offsets), pa.py_buffer(chunk)),
        "later": pa.array(later),
    })


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """(lang, chunk, later, times): the distinct chunks of all texts."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, data, offsets, continued in _parts(batches, overlap):
            yield _chunks(langs, data, offsets, continued, overlap)

    # Ending with a break, a text's last word is followed by a byte like all others.
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"))
    return texts.mapInArrow(parse, "lang string, chunk string, later boolean").groupBy("lang", "chunk", "later").agg(F.count("*").alias("times"))


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold enough text to count."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += batch.nbytes
        if size >= COUNTED_TOGETHER:
            yield pa.Table.from_batches(kept).combine_chunks()
            kept, size = [], 0
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def _slots(hashes: np.ndarray, words: int) -> np.ndarray:
    """The filter's bit for each run of so many neighbouring words, by the words' hashes."""
    count = max(len(hashes) - words + 1, 0)
    starts = np.arange(count)
    return runs.run_hash(runs.running(hashes), starts, starts + words) % np.uint64(FILTER_BITS)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts and where each begins."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _counts(chunks: pa.Table, sizes: list[int], overlap: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(lang, words, phrase, times) for the phrases of each size in some chunks; size 0 stands for all words."""
    data, offsets = _bytes(chunks["chunk"].combine_chunks())
    word_ends = np.flatnonzero((data == SPACE) | (data == LINE))
    word_offsets = np.concatenate([[0], word_ends - np.arange(len(word_ends))])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(word_ends), [None, pa.py_buffer(word_offsets), pa.py_buffer(np.delete(data, word_ends))]
    ).dictionary_encode()
    codes, names = words.indices.to_numpy(), words.dictionary
    first = np.searchsorted(word_ends, offsets)
    chunk = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    langs = chunks["lang"].combine_chunks().dictionary_encode()
    lang, times = langs.indices.to_numpy()[chunk], chunks["times"].to_numpy()[chunk]
    counted = ~chunks["later"].combine_chunks().to_numpy(zero_copy_only=False)[chunk] | (np.arange(len(chunk)) - first[chunk] >= overlap)
    joined = data[word_ends] == SPACE  # whether a word and the next one are in one piece of text
    if frequent is not None:
        name_bytes, name_offsets = _bytes(names)
        hashes = runs.word_hashes(name_bytes, name_offsets[:-1], name_offsets[1:])[codes]

    between = pa.scalar(" ", pa.large_string())
    for size in sizes:
        ends = counted.copy()
        for back in range(1, size):
            ends[back:] &= joined[: len(joined) - back]
            ends[:back] = False
        if frequent is not None:
            passes = frequent[_slots(hashes, size - 1)]  # by the first word of each shorter phrase
            ends[size - 1 :] &= passes[:-1] & passes[1:]
        at = np.flatnonzero(ends)
        columns = {"lang": lang[at], **{f"word{i}": codes[at - size + 1 + i] for i in range(size)}}
        found = pa.table({**columns, "times": times[at]}).group_by(list(columns), use_threads=False).aggregate([("times", "sum")])
        phrase = [names.take(found[f"word{i}"].combine_chunks()).cast(pa.large_string()) for i in range(size)]
        yield pa.record_batch({
            "lang": langs.dictionary.take(found["lang"].combine_chunks()),
            "words": pa.array(np.full(len(found), size, np.int32)),
            "phrase": (pc.binary_join_element_wise(*phrase, between) if size else pa.array([""] * len(found))).cast(pa.string()),
            "times": found["times_sum"].combine_chunks(),
        })


def _counted(dictionary: DataFrame, sizes: list[int], overlap: int, least: int, frequent=None) -> DataFrame:
    """(lang, words, phrase, f): phrases of the given sizes that occur at least so often. frequent: a broadcast filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if frequent is None else np.unpackbits(np.frombuffer(frequent.value, np.uint8), bitorder="little").view(bool)
        for chunks in _gathered(batches):
            yield from _counts(chunks, sizes, overlap, bits)

    counts = dictionary.mapInArrow(count, "lang string, words int, phrase string, times long")
    totals = counts.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("f"))
    return totals.where((F.col("f") >= least) | (F.col("words") == 0))


def _filter(phrases: DataFrame, words: int):
    """The bits of all given phrases of so many words, sent to each executor once."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes(batch.column("phrase"))
            starts, ends, _ = runs.words(data, offsets, IS_WORD)
            slots = _slots(runs.word_hashes(data, starts, ends), words)[::words]
            yield pa.record_batch({"bit": pa.array(slots.astype(np.int64) + 1)})  # Spark's bitmaps count from 1

    bits = phrases.where(F.col("words") == words).select("phrase").mapInArrow(place, "bit long")
    maps = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map"))
    whole = bytearray(FILTER_BITS // 8)
    for row in maps.collect():  # at most FILTER_BITS in all
        begin = (row.bucket - 1) * len(row.map)
        whole[begin : begin + len(row.map)] = row.map
    return phrases.sparkSession.sparkContext.broadcast(bytes(whole))


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, words, phrase, f): every phrase of up to ``longest`` words that occurs at least ``least`` times.

    One more row for each language, with no words, has the number of all words.
    """
    overlap = longest - 1
    dictionary = tables.written(chunk_dictionary(docs, overlap), "chunks")
    found = tables.written(_counted(dictionary, [0, 1], overlap, least), "phrases")
    for size in range(2, longest + 1):
        longer = _counted(dictionary, [size], overlap, least, _filter(found, size - 1))
        found = found.unionByName(tables.written(longer, "phrases"))
    return found


def association(a: Column, left: Column, right: Column) -> Column:
    """1,000,000 a² / (left right), rounded down; exact for counts up to 10**16, whose products pass 64 bits."""
    a, left, right = (x.cast("decimal(16,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000) * (a * a), left * right)


def _part(start: Column, size: Column) -> Column:
    """So many words of the row's phrase, from the given one (from 1 on)."""
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def _parts_of(size: int) -> Callable[[Column], Column]:
    return lambda start: _part(start, F.lit(size))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    docs: lang, text and any other columns, which play no part. Texts are taken with A-Z in
    lower case; a phrase lies between two of ``.,;:!?`` and line ends. a is how often the
    phrase occurs, l and r how often its two parts do, at the cut where the score
    1,000,000 a² / (l r) is lowest, and n the number of all words. A phrase is left out if at
    least ``covered`` percent of its occurrences lie inside one longer phrase. Ties go to
    the more frequent phrase, then to the first by bytes. Null texts count as empty, and
    documents without a language have the language und. An empty table gives no rows.
    """
    counts = count_phrases(docs, longest, least)
    found = counts.where("words > 1").select("lang", "words", "phrase", F.col("f").alias("a"))
    cuts = [
        F.when(F.col("words") > k, F.struct(F.lit(k).alias("k"), _part(F.lit(1), F.lit(k)).alias("left"), _part(F.lit(k + 1), F.lit(longest)).alias("right")))
        for k in range(1, longest)
    ]
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    halves = found.select("*", F.inline(F.filter(F.array(*cuts), lambda c: c.isNotNull())))
    halves = halves.join(parts.select("lang", F.col("part").alias("left"), F.col("part_f").alias("l")), ["lang", "left"])
    halves = halves.join(parts.select("lang", F.col("part").alias("right"), F.col("part_f").alias("r")), ["lang", "right"])
    scored = halves.withColumn("score", association(F.col("a"), F.col("l"), F.col("r")))
    scored = scored.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = F.array().cast("array<string>")
    for size in range(2, longest):
        starts = F.when(F.col("words") > size, F.sequence(F.lit(1), F.col("words") - size + 1)).otherwise(F.array())
        inside = F.concat(inside, F.transform(starts, _parts_of(size)))
    longer = found.select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))).orderBy(*best)
    ranked = own.withColumn("rank", F.row_number().over(apart)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n",
        F.col("cut.score").alias("score"),
    )


def phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(tables.read(spark, root, "documents").select("lang", "text"))
