"""Remove lines that many documents share, such as licence headers, menus and disclaimers.

Lines are compared by a key: the line without ASCII white space at both ends
and with A-Z in lower case. Only 128-bit hashes of the keys are shuffled, never
the lines. A hash found in enough documents keeps its lines in the document
with the smallest id and loses them everywhere else.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import tables

SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: trimmed, A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(SPACE))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def _key_hash(key: Column) -> Column:
    """128 bits of a key as a struct; the leading number seeds the second half differently."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """(h1, h2, doc_id, pos, first): every line long enough to judge.

    ``first`` marks one line for each key and document, so that its sum counts
    documents. Sorting a document's lines by hash finds it without a shuffle.
    """
    keys = F.transform(F.split("text", "\n"), line_key)
    hashed = F.transform(
        keys, lambda key, pos: F.when(F.char_length(key) >= min_chars, F.struct(_key_hash(key).alias("h"), pos.alias("pos")))
    )
    ordered = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.array_sort(F.filter(hashed, lambda x: x.isNotNull())).alias("_lines")
    )
    marked = F.transform(
        "_lines",
        lambda x, i: F.struct(
            x["h"]["h1"].alias("h1"), x["h"]["h2"].alias("h2"), x["pos"].alias("pos"),
            ((i == 0) | (F.get("_lines", i - 1)["h"] != x["h"])).cast("int").alias("first"),
        ),
    )
    return ordered.select("doc_id", F.inline(marked))


def shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """(h1, h2, owner): hashes of lines found in ``min_docs`` documents, and the smallest doc_id."""
    counted = line_occurrences(docs, min_chars).groupBy("h1", "h2").agg(
        F.sum("first").alias("docs"), F.min("doc_id").alias("owner")
    )
    return counted.where(F.col("docs") >= min_docs).drop("docs")


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    docs: doc_id, text and any other columns, which stay as they are (columns
    already called n_lines or n_dropped are replaced). A null text counts as
    one empty line and stays null. Rows without a doc_id stay whole and count
    in no total. Repeated rows of one doc_id stay repeated; each counts as a
    document, and they keep their lines if that doc_id is the smallest.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines_column, lost_column = tables.unused(docs, "lines"), tables.unused(docs, "lost")
    # Written, so that the join below shuffles both sides itself and can split a line that most documents hold.
    shared = tables.written(shared_lines(docs, min_chars, min_docs), "shared_lines")
    lost = (
        line_occurrences(docs, min_chars)
        .join(shared, ["h1", "h2"])
        .where(F.col("doc_id") != F.col("owner"))
        .groupBy("doc_id")
        .agg(F.collect_set("pos").alias(lost_column))
    )
    # A column of its own: the lines are looked up by position below, and must not be split anew each time.
    split = docs.join(lost, "doc_id", "left").withColumn(lines_column, F.split(F.coalesce("text", F.lit("")), "\n"))
    gone = F.coalesce(lost_column, F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines_column) - 1), gone)
    text = F.when(F.size(gone) == 0, F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines_column, i)), "\n")
    )
    return split.select(
        *[(text.alias(c) if c == "text" else F.col(f"`{c}`")) for c in docs.columns],
        F.size(lines_column).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
    )


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its lines, those dropped as shared, and a digest of the text left."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
