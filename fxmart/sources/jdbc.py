"""Exporting rates to, and importing them from, a relational database over JDBC.

Export replaces the loaded days in the remote table: the rows are first
written to a staging table with Spark's JDBC writer, then one transaction on
the driver's connection deletes the days from the target and copies the
staged rows in, so a failure leaves the target either unchanged or complete.

Import reads a date range split by ``rate_date`` across tasks, with the date
bounds pushed into each task's query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart import schemas
from fxmart.operators.storage import conform

RATES_COLUMNS = ", ".join(schemas.RATES.names)


def _connection(spark: SparkSession, url: str, props: dict):
    jprops = spark._jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    return spark._jvm.java.sql.DriverManager.getConnection(url, jprops)


def export_rates(
    spark: SparkSession,
    rates: DataFrame,
    url: str,
    table: str,
    staging_table: str,
    props: dict,
    start,
    end,
    partitions: int = 8,
) -> None:
    """Replace days ``start`` to ``end`` of the remote ``table`` with ``rates`` rows of those days."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = conform(rates.where(F.col("rate_date").between(s, e)), schemas.RATES)
    rows.repartition(partitions).write.mode("overwrite").option("truncate", "true").jdbc(
        url, staging_table, properties=props
    )
    conn = _connection(spark, url, props)
    try:
        conn.setAutoCommit(False)
        delete = conn.prepareStatement(f"DELETE FROM {table} WHERE rate_date BETWEEN ? AND ?")
        delete.setDate(1, spark._jvm.java.sql.Date.valueOf(str(start)))
        delete.setDate(2, spark._jvm.java.sql.Date.valueOf(str(end)))
        delete.executeUpdate()
        conn.createStatement().executeUpdate(
            f"INSERT INTO {table} ({RATES_COLUMNS}) SELECT {RATES_COLUMNS} FROM {staging_table}"
        )
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def import_rates(
    spark: SparkSession,
    url: str,
    table: str,
    props: dict,
    start: str | dt.date,
    end: str | dt.date,
    partitions: int = 8,
) -> DataFrame:
    """Read rates for days ``start`` to ``end``, split by ``rate_date`` into ``partitions`` tasks."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "rate_date")
        .option("lowerBound", str(start))
        .option("upperBound", str(dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)))
        .option("numPartitions", partitions)
    )
    for k, v in props.items():
        reader = reader.option(k, v)
    df = reader.load()
    df = df.where(F.col("rate_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return conform(df, schemas.RATES)
