"""Places of rows in an order, without bringing a whole group of rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxmart.llm import tables


def text_key(column: Column) -> Column:
    """A text or null as a text that is never null and sorts alike, null first."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def numbered(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """``rows`` with ``place``, from 0 on in ``order`` within their group, and ``total``, the group's number of rows.

    The rows are dealt out by ranges of group and order, so a group may span many
    tasks. Each task counts on its own; the counts of the tasks before it, one
    number for each task and group, are added afterwards. Rows that are equal in
    ``order`` follow each other in any order. The group's columns are not null.
    """
    kept = [c for c in rows.columns if c not in group]
    keyed = rows.select(*group, F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.struct(*order).alias("order"))
    keys = [*group, "order"]
    dealt = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Written, since the numbers below hold only as long as every row stays in its task.
    dealt = tables.written(dealt.select(*group, "row", F.monotonically_increasing_id().alias("serial")), "ordered_rows")
    part = F.shiftright("serial", 33).alias("part")
    tasks = dealt.groupBy(*group, part).agg(F.min("serial").alias("first"), F.count("*").alias("count"))
    earlier = Window.partitionBy(*group).orderBy("part")
    tasks = tasks.select(
        *group, "part",
        (F.sum("count").over(earlier) - F.col("count") - F.col("first")).alias("shift"),
        F.sum("count").over(Window.partitionBy(*group)).alias("total"),
    )
    joined = dealt.select("*", part).join(tasks, [*group, "part"])
    return joined.select(*group, "row.*", (F.col("serial") + F.col("shift")).alias("place"), "total")
