"""Reading the pipeline's tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart import schemas


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema (no inference)."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_raw(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Scan the landing table for requested days ``start`` to ``end`` (inclusive).

    The day bounds are plain filters on ``date``: on a table partitioned by
    ``date`` they prune directories, on a flat file they become Parquet
    row-group filters.
    """
    df = spark.read.schema(schemas.RAW_QUOTES).parquet(path)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    return df


def raw_day_range_job(spark: SparkSession, root: str, start="2025-01-01", end="2025-01-31") -> DataFrame:
    """Landing rows for requested days ``start`` to ``end``, unchanged, in the all-string schema."""
    return read_raw(spark, table_path(root, "raw_quotes"), start, end)
