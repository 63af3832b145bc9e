"""Ordered numbering and running maxima inside groups, without one task per group.

A hot group (one report or owner holding a large share of the rows) would land in
a single task under a window partitioned by the group alone.  These helpers split
each group into buckets of a column that is monotone in the ordering, work inside
each (group, bucket), and carry the effect of earlier buckets through a small
per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarledger.functions.joins import in_small_tasks


def position_in_group(
    df: DataFrame,
    group: list[str],
    bucket: Column,
    order: list[Column],
    name: str = "position",
    bucket_descending: bool = False,
) -> DataFrame:
    """Add `name`: row_number() over (partition by group order by order), 1-based.

    `bucket` must be non-decreasing along `order` (non-increasing when
    `bucket_descending`).  Rows are numbered inside each (group, bucket) and
    offset by the row counts of the earlier buckets of the group.
    """
    b = "__bucket"
    staged = df.withColumn(b, bucket)
    counts = staged.groupBy(*group, b).agg(F.count(F.lit(1)).alias("__n"))
    bucket_order = F.col(b).desc() if bucket_descending else F.col(b).asc()
    prior = Window.partitionBy(*group).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, b, F.coalesce(F.sum("__n").over(prior), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy(*group, b).orderBy(*order)
    numbered = staged.withColumn("__inner", F.row_number().over(inner))
    return (
        numbered.join(offsets, [*group, b], "inner")
        .withColumn(name, (F.col("__offset") + F.col("__inner")).cast("int"))
        .drop(b, "__inner", "__offset")
    )


def prior_max_in_group(
    df: DataFrame,
    group: list[str],
    order_col: str,
    value_col: str,
    bucket_width: int,
    name: str,
    rows: int,
) -> DataFrame:
    """Add `name`: max(value_col) over rows of the group whose integer `order_col` is strictly smaller.

    `rows` bounds the rows of `df`; it sets how many tasks share the sorting.
    """
    b = "__bucket"
    staged = df.withColumn(b, F.floor(F.col(order_col) / F.lit(bucket_width)))
    per_bucket = staged.groupBy(*group, b).agg(F.max(value_col).alias("__bmax"))
    prior = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*group, b, F.max("__bmax").over(prior).alias("__carry"))
    inner = Window.partitionBy(*group, b).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    within = in_small_tasks(staged, rows, *group, b).withColumn("__inner", F.max(value_col).over(inner))
    return (
        within.join(carried, [*group, b], "inner")
        .withColumn(name, F.greatest("__carry", "__inner"))
        .drop(b, "__inner", "__carry")
    )


def median_in_group(df: DataFrame, group: list[str], value: str, bucket_width: float) -> DataFrame:
    """The exact median of the number `value` per group, as column `median`; of an even count, the middle two's mean.

    Equal values are counted together, and counts per bucket of values show which buckets hold the middle: only
    the values in those are put in order.
    """
    b = "__bucket"
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n")).withColumn(
        b, F.floor(F.col(value) / F.lit(bucket_width)))
    whole = Window.partitionBy(*group)
    upto = whole.orderBy(b).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low, high = F.floor((F.col("__all") + 1) / 2), F.floor(F.col("__all") / 2) + 1
    buckets = (
        counts.groupBy(*group, b).agg(F.sum("__n").alias("__size"))
        .select(*group, b, "__size", F.sum("__size").over(upto).alias("__end"), F.sum("__size").over(whole).alias("__all"))
        .where((F.col("__end") >= low) & (F.col("__end") - F.col("__size") < high))
        .select(*group, b, "__all", (F.col("__end") - F.col("__size")).alias("__before"))
    )
    inner = Window.partitionBy(*group, b).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.join(buckets, [*group, b])
        .withColumn("__end", F.col("__before") + F.sum("__n").over(inner))
        .where((F.col("__end") >= low) & (F.col("__end") - F.col("__n") < high))
        .groupBy(*group).agg(((F.min(value) + F.max(value)) / 2).alias("median"))
    )
