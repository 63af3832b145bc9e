"""Join helpers: broadcast only what has a known size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor; a key and a few values per row.
BROADCAST_ROW_LIMIT = 4_000_000

# Rows that one task groups or sorts at a time.
TASK_ROWS = 500_000


def broadcast_within(df: DataFrame, row_bound: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint `df` for broadcast when an upper bound of its rows is known and within `limit`.

    Beyond the limit (or with no bound) the join is left to the planner: a sort-merge
    join whose skewed partitions adaptive execution splits.
    """
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(df)
    return df


def in_small_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Redistribute `df`, of at most `rows` rows, by `keys` into tasks of about TASK_ROWS rows each.

    Lines compress so well that a task sized by its bytes can hold tens of millions of them.  Grouping or sorting
    by (at least) `keys` then needs no further shuffle, and its memory per task doesn't grow with the table.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)


def spread(df: DataFrame) -> DataFrame:
    """Redistribute rows about to be parsed when they arrive in fewer tasks than the cluster has cores.

    A few large Parquet row groups would otherwise keep most cores idle during
    per-line parsing.  Input that already has enough splits (any large input),
    and streaming input, is returned unchanged, so no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
