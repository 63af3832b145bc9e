"""Drops lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.functions.joins import broadcast_within
from solarledger.llm.common import SPACE, free_name, let, read, with_text
from solarledger.sources.storage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with the letters A to Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    # lower() is much faster than translate() and does the same to text of one byte a character.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Positions of the lines to drop: one row (doc_id, dropped array<int>) per document that loses any.

    Lines are exploded, normalised and hashed (128 bits).  A key of at least `min_chars` characters
    found in at least `min_docs` distinct documents is dropped everywhere but in the largest doc_id
    that holds it, where all its lines stay.  Counting distinct documents spreads a line held by a
    third of all documents over all tasks.  The shared keys are stored before their lines are looked up:
    up to a million are broadcast, and beyond that adaptive execution can split the join at a frequent key.  Documents without a doc_id are not counted and lose nothing.
    """
    exploded = docs.where(F.col("doc_id").isNotNull() & (F.length("text") >= min_chars)).select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keyed = exploded.select("doc_id", "pos", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    lines = materialize(
        keyed.select("doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line-keys")
    shared = materialize(
        lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs).drop("n_docs"), "shared-lines")
    return (lines.join(broadcast_within(shared, shared.count(), limit=1_000_000), ["h1", "h2"]).where(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))


def without_lines(text: Column, dropped: Column) -> Column:
    """`text` without the lines at the ascending positions `dropped`; the others are joined by a line feed."""
    def kept(s: Column) -> Column:
        lines, gone = s["lines"], s["gone"]

        def stretch(i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(gone, i - 1) + 1)
            end = F.coalesce(F.get(gone, i), F.size(lines))
            return F.slice(lines, start + 1, end - start)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch)), "\n")
    parts = F.struct(F.split(text, "\n").alias("lines"), dropped.alias("gone"))
    return F.when(dropped.isNull(), text).otherwise(let(parts, kept))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents, all columns and rows kept, without the lines that `repeated_lines` names.

    Null texts stay null; a document that loses every line has an empty text.
    """
    key, gone = free_name(docs, "key"), free_name(docs, "gone")
    found = repeated_lines(docs, min_chars, min_docs).select(F.col("doc_id").alias(key), F.col("dropped").alias(gone))
    joined = docs.join(found, F.col("doc_id") == F.col(key), "left")
    return with_text(joined, without_lines(F.col("text"), F.col(gone))).select(*docs.columns)


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeats, and a digest of the text that stays."""
    docs = read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = docs.join(repeated_lines(docs), "doc_id", "left")
    return joined.select(
        "doc_id",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(without_lines(F.col("text"), F.col("dropped")), 256).alias("kept_sha256"))
