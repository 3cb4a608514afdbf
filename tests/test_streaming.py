"""Streaming jobs end equal to their batch definitions, also across a stop and restart."""

import pytest
from pyspark.sql import functions as F

from fxmart import schemas, session
from fxmart.plans import load
from fxmart.streaming import catch_up


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_document_catch_up_equals_merge(spark, request, dataset):
    sf001 = request.getfixturevalue(dataset)
    cols = ["feed_id", "date", *schemas.QUOTE_FIELDS]
    from collections import Counter

    streamed = Counter(tuple(r) for r in catch_up.document_catch_up_job(spark, sf001).select(*cols).collect())
    merged = Counter(tuple(r) for r in load.raw_after_landing_job(spark, sf001).select(*cols).collect())
    assert streamed == merged


@pytest.fixture()
def split_rates(spark, sf001):
    """rates cut into three files whose rows arrive out of date order (late rows in the last one)."""
    work = session.work_dir(spark, "split")
    rates = spark.read.schema(schemas.RATES).parquet(f"{sf001}/rates.parquet")
    part = F.abs(F.xxhash64("feed_id", "char_code", "rate_date")) % 3
    for i in range(3):
        rates.where(part == i).coalesce(1).write.parquet(f"{work}/all/part{i}")
    return work


def _run_in_two_steps(spark, work, run):
    """First run sees two files; after a stop, the third lands and the job resumes."""
    src = f"{work}/source"
    for i in range(2):
        spark.read.parquet(f"{work}/all/part{i}").coalesce(1).write.mode("append").parquet(src)
    run(catch_up.file_stream(spark, src, schemas.RATES, max_files=1))
    spark.read.parquet(f"{work}/all/part2").coalesce(1).write.mode("append").parquet(src)
    run(catch_up.file_stream(spark, src, schemas.RATES, max_files=1))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_document_stream_never_applies_an_older_fetch(spark, request, dataset):
    """Newest fetches arrive first, older ones after a restart; the older ones must not win."""
    from collections import Counter

    from pyspark.sql import Window

    root = request.getfixturevalue(dataset)
    work = session.work_dir(spark, "doc_order")
    docs = spark.read.schema(schemas.RATE_DOCS).parquet(f"{root}/rate_docs.parquet")
    newest_first = Window.partitionBy("feed_id", "date").orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    ranked = docs.withColumn("k", F.row_number().over(newest_first))
    ranked.where("k = 1").drop("k").coalesce(1).write.mode("append").parquet(f"{work}/src")
    load.copy_landing(spark, root, f"{work}/landing")
    catch_up.document_catch_up(
        spark, catch_up.file_stream(spark, f"{work}/src", schemas.RATE_DOCS), f"{work}/landing", f"{work}/state"
    )
    ranked.where("k > 1").drop("k").coalesce(1).write.mode("append").parquet(f"{work}/src")
    catch_up.document_catch_up(
        spark, catch_up.file_stream(spark, f"{work}/src", schemas.RATE_DOCS), f"{work}/landing", f"{work}/state"
    )
    cols = ["feed_id", "date", *schemas.QUOTE_FIELDS]
    streamed = Counter(tuple(r) for r in load.read_landing(spark, f"{work}/landing").select(*cols).collect())
    merged = Counter(tuple(r) for r in load.raw_after_landing_job(spark, root).select(*cols).collect())
    assert streamed == merged
