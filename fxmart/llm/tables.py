"""Small helpers that the corpus operators share for reading and keeping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxmart import session


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column, for a helper column that must not meet the caller's own."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder that all executors share, and read back.

    Later jobs then start from files: nothing is computed twice, and a lost
    executor costs only its running tasks. While writing, batches for Python have
    a thousand rows at most, since rows with long texts take much memory.
    """
    spark = df.sparkSession
    path = session.work_dir(spark, name)
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(int(before), 1_000) if int(before) > 0 else 1_000)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)
