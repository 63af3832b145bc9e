"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.functions.joins import broadcast_within
from solarledger.sources.storage import materialize

# White space that separates words: space and the control characters from tab to carriage return.
SPACE = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The white-space separated words of a text as an array; null and blank texts have none."""
    parts = F.split(F.btrim(text, F.lit(SPACE)), f"{SPACE_CLASS}+")
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), parts).otherwise(F.array().cast("array<string>"))


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, with as many underscores in front as no column of `docs` has."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """`docs` with `text` replaced and, where the table carries it, its length `n_chars` brought up to date."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).cast(kind))
    return changed.select(*docs.columns)


def without(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """`docs` without the rows whose doc_id is in the one column of `ids`; rows without a doc_id stay.

    The ids are stored and counted first, and broadcast only while there are few: then texts aren't shuffled.
    """
    name = free_name(docs, "gone")
    gone = materialize(ids.toDF(name).distinct(), label)
    return docs.join(broadcast_within(gone, gone.count(), limit=1_000_000), docs["doc_id"] == gone[name], "left_anti")
