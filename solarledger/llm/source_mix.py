"""Mixes sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarledger.llm.common import WORD, free_name, read
from solarledger.sources.storage import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: columns source, source_size, target; one row per source.

    Sources in code-point order (null last) take the `weights` in turn and share the total size.
    No target exceeds `max_repeats` times its source; what is above is shared again by weight.
    That ends at one level for all open sources, the greatest share per weight found when sources
    are filled in the order in which they reach their limits.  The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = per_source.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
    limit = F.col("source_size") * max_repeats
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(*BEFORE)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(filled), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """How much of each document enters the mix: one row per document.

    Returns doc_id, source, size, source_size, target and taken (words, repeats counted).  Documents
    are shuffled inside their source by a seeded hash; each has a virtual time, the source's words up
    to its middle divided by the source's target, and each repeat of the source follows one pass
    later.  All copies are ranged by virtual time and cut where their words reach the total.  Whole
    documents are taken, so a source may miss its target by half a document.

    Running totals are kept in two steps (inside hash ranges of about the square root of all rows, then
    over the ranges), so that no task holds a whole source.  Null texts have size 0, null sources form
    one source, and an empty table gives an empty mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("h")), "mix-sizes")
    rows = sizes.count()
    ranges = max(1, math.ceil(rows / max(500, math.isqrt(rows))))
    ranged = sizes.withColumn("range", F.floor((F.col("h") / 2.0**64 + 0.5) * ranges))
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    offsets = totals.select(
        F.col("source").alias("__source"), F.col("range").alias("__range"),
        F.coalesce(F.sum("range_size").over(Window.partitionBy("source").orderBy("range").rowsBetween(*BEFORE)), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "range").orderBy("h", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "__source")
    same_source = F.col("source").eqNullSafe(F.col("__source"))
    middle = F.col("offset") + F.col("inside") - F.col("size") / 2
    timed = materialize(
        ranged.withColumn("inside", F.sum("size").over(inside))
        .join(offsets, same_source & (F.col("range") == F.col("__range"))).drop("__source", "__range")
        .join(targets, same_source)
        .select("doc_id", "source", "size", "h", "source_size", "target",
                F.when(F.col("target") > 0, middle / F.col("target")).alias("time")), "mix-times")

    def copy_time(i: Column) -> Column:
        return F.col("time") + i * F.col("source_size") / F.col("target")

    copies = timed.where("target > 0").select(
        "size", "h", "doc_id", F.posexplode(F.array(*[copy_time(F.lit(i)) for i in range(max_repeats)])).alias("copy", "time"))
    # Virtual times from 0 to infinity fall into a fixed number of ranges; only the one that the cut falls in is sorted.
    copies = copies.withColumn("range", F.floor(F.col("time") / (F.col("time") + 1) * ranges * 4))
    per_range = copies.groupBy("range").agg(F.sum("size").alias("range_size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    before = F.coalesce(F.sum("range_size").over(Window.orderBy("range").rowsBetween(*BEFORE)), F.lit(0))
    cut = per_range.select("range", before.alias("before")).where(F.col("before") < total).orderBy(F.desc("range")).first()
    if cut is None:
        return timed.select("doc_id", "source", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    place = ["time", "h", "doc_id", "copy"]
    running = F.sum("size").over(Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, 0))
    last = (copies.where(F.col("range") == cut["range"]).withColumn("running", running)
            .where(F.col("running") - F.col("size") / 2 <= total - cut["before"])
            .agg(F.max(F.struct(*place))).first()[0])

    def is_taken(i: int) -> Column:
        time = copy_time(F.lit(i))
        sooner = F.floor(time / (time + 1) * ranges * 4) < cut["range"]
        if last is None:
            return sooner
        here = F.struct(time.alias("time"), F.col("h"), F.col("doc_id"), F.lit(i).alias("copy"))
        edge = F.struct(*[F.lit(last[c]).cast(copies.schema[c].dataType).alias(c) for c in place])
        return sooner | (here <= edge)

    n_copies = sum((F.when(is_taken(i), 1).otherwise(0) for i in range(max_repeats)), F.lit(0))
    return timed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * n_copies).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, all columns kept, with the times each is repeated.

    That column is named `copies`, with underscores in front if the documents have one of that name.  Rows without a doc_id aren't taken.
    """
    key, copies = free_name(docs, "key"), free_name(docs, "n_copies")
    taken = mix(docs).where("taken > 0").select(F.col("doc_id").alias(key), (F.col("taken") / F.col("size")).cast("int").alias(copies))
    joined = docs.join(taken.distinct(), F.col("doc_id") == F.col(key))
    return joined.select(*docs.columns, F.col(copies).alias(free_name(docs, "copies")))


def source_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    return mix(read(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
