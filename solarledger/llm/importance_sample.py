"""Draws documents that resemble a target collection, by importance weights over hashed word n-grams."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarledger.llm.common import let, read
from solarledger.sources.storage import materialize

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# What stands between words: runs of all ASCII characters but digits and the letters a-z.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def feature_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for a null text."""
    found = F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def bucket(feature: Column) -> Column:
    return (F.crc32(feature.cast("binary")) % BUCKETS).cast("int")


def pair_buckets(firsts: Column, seconds: Column) -> Column:
    """Buckets of the word pairs that two arrays of one length spell."""
    return F.zip_with(firsts, seconds, lambda a, b: bucket(F.concat(a, F.lit(" "), b)))


def features(words: Column) -> Column:
    """Buckets of all words and all pairs of consecutive words, repeats kept."""
    n_pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.concat(F.transform(words, bucket), pair_buckets(F.slice(words, 1, n_pairs), F.slice(words, 2, n_pairs)))


def bucket_counts(texts: DataFrame) -> DataFrame:
    """How many features of all texts fall in each bucket: columns bucket, n.

    Texts are cut at line feeds and each distinct line is counted once, times its occurrences, so a
    passage that many texts share costs no more than a rare one.  The word pairs that span two lines
    are missing there and are added from the last and first words of neighbouring lines.
    """
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    within = lines.select(F.explode(let(feature_words(F.col("line")), features)).alias("bucket"), "n")

    def ends(line: Column) -> Column:
        return let(feature_words(line), lambda w: F.struct(F.get(w, F.lit(0)).alias("first"), F.get(w, F.size(w) - 1).alias("last")))

    worded = F.filter(F.transform(F.split("text", "\n"), ends), lambda e: e["first"].isNotNull())
    n_joints = F.greatest(F.size("ends") - 1, F.lit(0))
    joints = pair_buckets(F.slice("ends.last", 1, n_joints), F.slice("ends.first", 2, n_joints))
    across = texts.where(F.col("text").contains("\n")).select(worded.alias("ends")).select(F.explode(joints).alias("bucket"), F.lit(1).alias("n"))
    return within.union(across).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> Column:
    """An array constant: per bucket, 1000 times the log of how much more frequent it is in the target than in the documents."""
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = (every.join(bucket_counts(docs).withColumnRenamed("n", "s"), "bucket", "left")
              .join(bucket_counts(target).withColumnRenamed("n", "t"), "bucket", "left").fillna(0, ["s", "t"]))
    every_bucket = Window.partitionBy()
    all_s, all_t = F.sum("s").over(every_bucket), F.sum("t").over(every_bucket)
    more = ((F.col("t") + 1.0) * (all_s + BUCKETS)) / ((F.col("s") + 1.0) * (all_t + BUCKETS))
    gains = {row.bucket: row.gain for row in counts.select("bucket", F.floor(F.ln(more) * 1000).alias("gain")).collect()}
    return F.from_json(F.lit(json.dumps([gains[b] for b in range(BUCKETS)])), "array<long>")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Per document its features, weight, score and, where it is drawn, its rank: doc_id, n_features, weight, score, rank.

    A document's weight is the mean gain of its features (0 without any) and its score the weight
    plus Gumbel noise that `seed` and doc_id fix, so the documents with the highest scores are a
    weighted draw without replacement.  `percent` of the documents with at least `min_words` words
    are drawn, at equal scores the lower doc_id first.  Rows with one doc_id are documents of their
    own; empty tables give no rows, an empty target equal chances of every bucket.
    """
    gains = bucket_gains(docs, target)
    found = docs.select("doc_id", feature_words(F.col("text")).alias("words")).select(
        "doc_id", F.size("words").alias("n_words"), features(F.col("words")).alias("features"))
    n = F.size("features").cast("long")
    total = F.aggregate("features", F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get(gains, b))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(F.ln(-F.ln(uniform)) * -1000)
    scored = found.select("doc_id", n.alias("n_features"), F.when(n > 0, F.floor(total / n)).otherwise(0).alias("weight"),
                          (F.col("n_words") >= min_words).alias("eligible"), noise.alias("noise"))
    return ranked(scored.select("doc_id", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"), "eligible"), percent)


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """The scored documents with the ranks of the highest `percent` of the eligible ones.

    Documents are numbered within their score, and the numbers of documents above each score, one
    row per score, are added: no task sorts them all.
    """
    scored = materialize(scored, "importance-scores")
    sizes = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("size"))
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = sizes.select(F.col("score").alias("at"), F.coalesce(F.sum("size").over(above), F.lit(0)).alias("above"),
                           F.floor(F.sum("size").over(everything) * percent / 100).alias("drawn"))
    within = F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    rank = F.when(F.col("eligible"), F.col("above") + F.col("within"))
    return (scored.withColumn("within", within).join(F.broadcast(offsets), F.col("score") == F.col("at"), "left")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")))


def importance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents, with the ranks of the quarter drawn for its likeness to the benchmark texts."""
    return importance_sample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
