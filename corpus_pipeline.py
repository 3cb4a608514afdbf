"""From raw documents to token sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the folder of the
corpus tables, and returns what it keeps. All but the last return documents with
the columns they came with. Between stages the result is written and read again,
so that a stage starts from files and can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import bpe, decontaminate, line_dedup, near_dedup, quality, tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likely to be good, judged by a model that learns from the ratings of some."""
    model = quality.train(docs, tables.read(spark, sf_dir, "labels"))
    return quality.grade(docs, model).where("keep").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the lines that a document with a smaller id has too."""
    cut = line_dedup.drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    others = near_dedup.near_duplicates(docs).where(F.col("doc_id") != F.col("class_id"))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.find_contamination(docs, tables.read(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens, with the text that they spell in place of the original."""
    encoded = bpe.encode(docs).withColumn("n_tokens", F.size("tokens"))
    return bpe.decode(encoded.drop("text"), column="text")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = tables.written(stage(spark, docs, sf_dir), stage.__name__)
    return STAGES[-1][1](spark, docs, sf_dir)
