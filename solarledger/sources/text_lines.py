"""Lines of text files numbered by their position in the file, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, paths: list[str] | str, recursive: bool = False) -> DataFrame:
    """(file_path, file_time, line_no, value) for every line, line_no counted from 1 per file.

    Spark reads a large file as several splits.  The lines of a split come in file order and get
    consecutive ids, so a line's number is its distance from the split's first id plus the lines of
    the file's earlier splits.  Only one row per split is shuffled and broadcast, never the lines.
    """
    raw = (
        spark.read.option("recursiveFileLookup", recursive).text(paths)
        .select(
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path"),
            F.col("_metadata.file_modification_time").alias("file_time"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("seq"),
            "value",
        )
    )
    splits = raw.groupBy("file_path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"))
    prior = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_path", "split", (F.coalesce(F.sum("n").over(prior), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return raw.join(F.broadcast(starts), ["file_path", "split"]).select(
        "file_path", "file_time", (F.col("seq") + F.col("shift")).cast("int").alias("line_no"), "value")
