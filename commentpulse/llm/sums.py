"""Running sums over tables too large for one ordered task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, value: str, group: list[str], block: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before and at each, by (block, order) within ``group``.

    The start of each block comes from a table of one row per block.
    """
    blocks = rows.groupBy(*group, block).agg(F.sum(value).alias("words"))
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.struct(*group, block).alias("in_block"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("inside", F.sum(value).over(inside))
    joined = summed.join(starts, F.struct(*group, block).eqNullSafe(F.col("in_block")))
    return joined.withColumn(name, F.col("before") + F.col("inside")).drop("before", "inside", "in_block")
