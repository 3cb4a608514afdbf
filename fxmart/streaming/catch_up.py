"""Catch-up loaders: landed quotes into rates, fetched documents into the landing table.

A landed feed-day is always loaded from all its rows in the landing table. The
document loader keeps, next to the checkpoint, a small table of the fetch that
each feed-day was last landed from, so a batch never applies an older fetch over
a newer one, whatever order files arrive in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart import schemas, session
from fxmart.operators import storage
from fxmart.plans import documents, load
from fxmart.sources import xml
from fxmart.sources.tables import read_table, table_path

FEED_DAY = ["feed_id", "date"]


def file_stream(spark: SparkSession, folder: str, schema, name_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` (optionally only files matching ``name_glob``)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream, whether it is one file or a folder.

    Files in subfolders belong to the table too, such as those of month partitions.
    """
    path = table_path(root, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    return file_stream(spark, root, schema, f"{name}.parquet")


def _written(spark: SparkSession, batch: DataFrame, path: str, schema) -> DataFrame:
    """Write a micro-batch once and read it back, so the handler's several actions
    do not each re-read the source files."""
    batch.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _applied(spark: SparkSession, applied_path: str, order_cols) -> DataFrame | None:
    """What each feed-day was last built from, from the append-only applied log."""
    if not storage.table_exists(spark, applied_path):
        return None
    log = spark.read.parquet(applied_path)
    return log.groupBy(*FEED_DAY).agg(F.max(F.struct(*order_cols)).alias("_applied"))


def _newer_than_applied(spark: SparkSession, candidates: DataFrame, applied_path: str, order_cols) -> DataFrame:
    """Keep candidate feed-days whose (order_cols) is newer than what was applied before."""
    applied = _applied(spark, applied_path, order_cols)
    if applied is None:
        return candidates
    joined = candidates.join(applied, FEED_DAY, "left")
    return joined.where(F.col("_applied").isNull() | (F.struct(*order_cols) > F.col("_applied"))).drop("_applied")


def _record_applied(applied_path: str, chosen: DataFrame, order_cols) -> None:
    """Append the feed-days just applied to the applied log (never rewritten)."""
    chosen.select(*FEED_DAY, *order_cols).write.mode("append").parquet(applied_path)


def load_catch_up(
    spark: SparkSession,
    landing: DataFrame,
    landed: Callable[[], DataFrame],
    rates_path: str,
    state: str,
    at=None,
    currencies: DataFrame | None = None,
) -> None:
    """Stream landed rows into the rates table until caught up.

    ``landing`` is a streaming DataFrame of landing rows, and ``landed`` reads
    the same table as it stands. A micro-batch only names the feed-days that
    changed. Each is loaded from all its landed rows, as a batch load does, so a
    feed-day may be split over files and files may come in any order. Rejected
    feed-days are written under ``state``.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        work = session.fresh_dir(f"{state}/batches", str(batch_id))
        changed = _written(spark, batch.select(*FEED_DAY).distinct(), f"{work}/changed", "feed_id long, date date")
        first, last = changed.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return
        rows = landed().where(F.col("date").between(first, last)).join(changed, FEED_DAY, "left_semi")
        load.load_rates(spark, rates_path, rows, work, at, currencies)

    query = (
        landing.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def load_catch_up_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Stream ``raw_quotes`` into a copy of rates until caught up; return the whole table."""
    work = session.work_dir(spark, "load_catch_up")
    load.copy_rates(spark, root, f"{work}/rates")
    landing = table_stream(spark, root, "raw_quotes", schemas.RAW_QUOTES)
    load_catch_up(spark, landing, lambda: read_table(spark, root, "raw_quotes"), f"{work}/rates", work, at)
    return load.read_rates(spark, f"{work}/rates")


def document_catch_up(spark: SparkSession, fetches: DataFrame, landing_path: str, state: str, at=None) -> None:
    """Stream fetched documents into the landing table until caught up.

    Each micro-batch takes, per feed-day, its latest landable fetch (by
    fetched_at, then doc_id) and applies it only if it is newer than the fetch
    the feed-day was last landed from; it replaces the feed-day's rows whole.
    Unlandable fetches are written under ``state``.
    """

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        work = session.fresh_dir(f"{state}/batches", str(batch_id))
        batch = _written(spark, batch, f"{work}/input", schemas.RATE_DOCS)
        chosen = documents.latest_landable(batch)
        chosen_path = f"{work}/chosen"
        _newer_than_applied(spark, chosen, f"{state}/applied", ["fetched_at", "doc_id"]).write.mode(
            "overwrite"
        ).parquet(chosen_path)
        chosen = spark.read.parquet(chosen_path)
        rows = documents.landed_rows(chosen, session.stamp(at))
        storage.replace_keys(
            spark, landing_path, schemas.RAW_QUOTES, "date", load.LANDING_ORDER, rows,
            chosen.select(*FEED_DAY), f"{work}/stage",
        )
        xml.with_parsed(batch).where(F.col("error").isNotNull()).select(
            "doc_id", "feed_id", "date", "http_status", "error"
        ).write.parquet(f"{work}/unlandable")
        _record_applied(f"{state}/applied", chosen, ["fetched_at", "doc_id"])

    query = (
        fetches.writeStream.foreachBatch(land_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def document_catch_up_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Stream ``rate_docs`` into a copy of the landing table until caught up; return it whole."""
    work = session.work_dir(spark, "document_catch_up")
    load.copy_landing(spark, root, f"{work}/landing")
    fetches = table_stream(spark, root, "rate_docs", schemas.RATE_DOCS)
    document_catch_up(spark, fetches, f"{work}/landing", work, at)
    return load.read_landing(spark, f"{work}/landing")
