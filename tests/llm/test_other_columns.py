"""Operators that return their input's rows: other columns keep their names and contents, and empty tables stay empty."""

import pytest
from pyspark.sql import functions as F

from fxmart.llm import bpe, line_dedup, passage_dedup, quality, secrets, suffix_dedup, urls

NAMES = ["lines", "lost", "_lines", "_lost", "cut", "Cut_", "_cut", "passages", "ranges", "tails", "_tails", "page", "_host", "_path", "_rule",
         "_grams", "_features", "_label", "random_hex", "_random_hex", "row", "start", "end", "pos", "h1", "size", "with space"]


@pytest.fixture(scope="module")
def operators(spark):
    rated = spark.createDataFrame([(i, ["fine words", "poor stuff", "vile rant"][i % 3]) for i in range(30)], "doc_id long, text string")
    labels = rated.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("quality"), (F.col("doc_id") % 3 == 2).cast("int").alias("toxic"))
    model, url_model = quality.train(rated, labels), urls.train(urls.labelled_urls(spark))
    return {
        "lines": line_dedup.drop_shared_lines,
        "passages": passage_dedup.drop_repeated_passages,
        "bytes": suffix_dedup.drop_repeated_bytes,
        "tokens": lambda docs: bpe.decode(bpe.encode(docs)),
        "grades": lambda docs: quality.grade(docs, model),
        "urls": lambda docs: urls.judge_urls(docs.withColumn("url", F.concat(F.lit("http://a.org/"), "text")), url_model),
        "secrets": secrets.find_secrets,
    }


@pytest.mark.parametrize("name", ["lines", "passages", "bytes", "tokens", "grades", "urls", "secrets"])
def test_other_columns_stay(spark, operators, name):
    shared = " ".join(f"word{i}" for i in range(60))
    texts = [shared, f"{shared}\nmore", None, "", "ff00" * 12]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = rows.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in NAMES])
    got = operators[name](rows)
    assert [c for c in got.columns if c in NAMES] == NAMES
    found = got.select("doc_id", *[f"`{c}`" for c in NAMES]).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, *[f"{c} {i}" for c in NAMES]) for i in range(len(texts))]

    none = operators[name](rows.where("false"))
    assert none.columns == got.columns and none.isEmpty()
