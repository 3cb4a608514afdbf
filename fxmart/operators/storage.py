"""Table storage on plain Parquet: conforming, clustering, appending versions and replacing keys.

Stored tables carry a month partition column derived from their day column.
Month partitions keep the file count low (about 60 folders for five years of
history) while still letting a load rewrite only the months it touches.

Replacing whole feed-days on Parquet, which has no DELETE, is a merge:

1. read only the affected month partitions (partition pruning),
2. drop the rows of the replaced keys (anti join) and add the new rows,
3. write the result to a staging folder first -- a job must not overwrite
   the files it is reading -- and
4. overwrite just those month partitions from the staged copy.

A month left with no rows is cleared through a static ``INSERT OVERWRITE``,
since a dynamic overwrite leaves a partition it has no rows for untouched.
Every step reads its inputs from written files, so a rerun after a lost
executor or a failed job starts from the same state and gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_COL = "part_month"

# Keys up to this number take some 10 MB when they are broadcast.
BROADCAST_KEYS = 100_000


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_partition(df: DataFrame, day_col: str) -> DataFrame:
    """Add the month partition column derived from ``day_col``."""
    return df.withColumn(PART_COL, F.trunc(F.col(day_col), "month"))


def rebalance_for_write(df: DataFrame, partition_col: str, order) -> DataFrame:
    """Group rows by output partition without a sampling pass, then sort by ``order``.

    The ``rebalance`` hint lets adaptive execution coalesce small partitions
    and split a partition that is too large into several tasks, so one hot
    month never lands in one task; each task's rows are sorted by series and
    date for tight Parquet statistics.
    """
    return df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *order)


def sized_keys(keys: DataFrame, rows: int | None = None) -> DataFrame:
    """``keys`` as the smaller side of a join: many of them are sorted and merged, few may be broadcast.

    Spark broadcasts what is small on disk. Stored keys take a few bytes a row there, but about a
    hundred in the memory of the driver, which builds the broadcast. ``rows`` is their number, if known.
    """
    rows = keys.count() if rows is None else rows
    return keys.hint("merge") if rows > BROADCAST_KEYS else keys


def _writer(df: DataFrame, mode: str):
    return df.write.mode(mode).option("partitionOverwriteMode", "dynamic")


def write_table(df: DataFrame, path: str, schema: T.StructType, day_col: str, order, mode="overwrite") -> None:
    """Write ``df`` conformed to ``schema``, month-partitioned by ``day_col`` and clustered by ``order``."""
    out = with_partition(conform(df, schema), day_col)
    out = rebalance_for_write(out, PART_COL, order)
    _writer(out, mode).partitionBy(PART_COL).parquet(path)


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(PART_COL, T.DateType())])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists at ``path`` (any Hadoop file system)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def existing_partitions(spark: SparkSession, path: str) -> set[str]:
    """Month partitions present in the table at ``path``, as 'YYYY-MM-DD' strings (one listing)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return set()
    prefix = f"{PART_COL}="
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    return {n[len(prefix):] for n in names if n.startswith(prefix)}


def read_table(spark: SparkSession, path: str, schema: T.StructType, day_col: str = None, start=None, end=None) -> DataFrame:
    """Read a stored table, pruning month partitions when day bounds are given.

    A table nothing was written to yet reads as empty.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(_stored_schema(schema)).parquet(path)
    if start is not None:
        s = F.lit(start).cast("date")
        df = df.where((F.col(PART_COL) >= F.trunc(s, "month")) & (F.col(day_col) >= s))
    if end is not None:
        e = F.lit(end).cast("date")
        df = df.where((F.col(PART_COL) <= F.trunc(e, "month")) & (F.col(day_col) <= e))
    return df.select(*schema.names)


def read_months(spark: SparkSession, path: str, schema: T.StructType, months) -> DataFrame:
    """Read only the given month partitions (dates of the months' first days)."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(_stored_schema(schema)).parquet(path)
    return df.where(F.col(PART_COL).isin(list(months))).select(*schema.names)


def overwrite_table(df: DataFrame, path: str, schema: T.StructType, day_col: str, order) -> None:
    """Rebuild a table in full: months that ``df`` has no rows for are emptied."""
    before = existing_partitions(df.sparkSession, path)
    write_table(df, path, schema, day_col, order, mode="overwrite")
    if before:
        months = df.select(F.trunc(F.col(day_col), "month")).distinct().collect()
        _clear_partitions(df.sparkSession, path, schema, sorted(before - {str(m[0]) for m in months}))


def append_versions(df: DataFrame, path: str, schema: T.StructType, day_col: str, order) -> None:
    """Append rows that carry a new ``version``; the first append creates the table."""
    write_table(df, path, schema, day_col, order, mode="append")


def _clear_partitions(spark: SparkSession, path: str, schema: T.StructType, months) -> None:
    """Empty whole month partitions through a static partition overwrite."""
    name = f"fxmart_clear_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}, {PART_COL} date) USING parquet "
        f"PARTITIONED BY ({PART_COL}) LOCATION '{path}'"
    )
    try:
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields)
        for month in months:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({PART_COL} = DATE'{month}') "
                f"SELECT {empty} WHERE 1 = 0"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_keys(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    day_col: str,
    order,
    new_rows: DataFrame,
    replaced: DataFrame,
    stage: str,
) -> None:
    """Replace every row of the ``replaced`` keys in the table at ``path`` by ``new_rows``.

    ``replaced`` holds the key columns that are replaced whole (for rates,
    ``feed_id`` and ``rate_date``); a key with no new rows is emptied. Rows of
    other keys are kept as they are. A new row that belongs to no replaced key
    fails the write before the table changes. ``stage`` must be a fresh folder.
    """
    key_cols = replaced.columns
    # The affected months: a list bounded by the calendar, not by the data.
    in_months = replaced.groupBy(F.trunc(F.col(day_col), "month")).count().collect()
    months = [r[0] for r in in_months]
    if not months:
        return
    replaced = sized_keys(replaced, sum(r[1] for r in in_months))
    if not new_rows.select(*key_cols).join(replaced, key_cols, "left_anti").isEmpty():
        raise ValueError(f"a new row has none of the replaced keys ({', '.join(key_cols)})")
    existing = existing_partitions(spark, path)
    touched = [m for m in months if str(m) in existing]
    in_touched = F.trunc(F.col(day_col), "month").isin(touched)
    if len(touched) < len(months):
        # These months hold no rows yet: nothing is read back, so they are written in place.
        write_table(new_rows.where(~in_touched) if touched else new_rows, path, schema, day_col, order, mode="overwrite")
    if not touched:
        return
    current = (
        spark.read.schema(_stored_schema(schema))
        .parquet(path)
        .where(F.col(PART_COL).isin(touched))
        .select(*schema.names)
    )
    kept = current.join(replaced, key_cols, "left_anti")
    merged = conform(kept, schema).unionByName(conform(new_rows.where(in_touched), schema))
    write_table(merged, stage, schema, day_col, order, mode="overwrite")
    staged = spark.read.schema(_stored_schema(schema)).parquet(stage)
    present = {str(r[0]) for r in staged.select(PART_COL).distinct().collect()}
    _writer(staged.select(*schema.names, PART_COL), "overwrite").partitionBy(PART_COL).parquet(path)
    emptied = [m for m in touched if str(m) not in present]
    if emptied:
        _clear_partitions(spark, path, schema, emptied)
