"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarledger.llm.common import let, read, words
from solarledger.sources.storage import materialize

# Per measure, the spread that is added to that of the group, so that uniform groups don't refuse small differences.
SLACK = {"symbol_share": 0.05, "dup_line_share": 0.1, "repeat_share": 0.1, "word_length": 1.0}
# A sketch counts values in buckets whose bounds grow by this share, so quantiles are right within half of it.
BUCKET_WIDTH = 0.01


def repeat_words(word: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text, the first occurrence included.

    Windows are hashed (64 bits) and sorted with their position, so equal ones are neighbours; the
    time grows with n log n, also for texts that repeat one word throughout.
    """
    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))), F.lit(0), lambda s, x: s + x)

    def repeated(hashes: Column) -> Column:
        def neighbours(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
            return let(F.sort_array(F.transform(F.filter(s, same), lambda x: x["i"])), covered)
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, neighbours))

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return let(word, lambda w: F.when(F.size(w) < 3, 0).otherwise(let(windows(w), repeated)))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use; null texts count as having no words."""
    def counted(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeat_words(w).cast("long").alias("n_repeat_words"))
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.select(
        "doc_id", "lang", "source", let(words(text), counted).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda a: F.struct(F.size(a).alias("n"), (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("dup"))).alias("l"))
    return found.select("doc_id", "lang", "source", "w.n_words", "w.word_chars", "n_symbols", F.col("l.dup").alias("n_dup_lines"),
                        "w.n_repeat_words", F.col("l.n").alias("n_lines"))


def quartiles(sketches: DataFrame, *groups: str) -> DataFrame:
    """Per group and measure: the number of documents n and the first and third quartile, low and high."""
    keys = [*groups, "measure"]
    merged = sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
    ranked = merged.withColumns({
        "rank": F.sum("n").over(Window.partitionBy(*keys).orderBy("bucket")), "total": F.sum("n").over(Window.partitionBy(*keys)),
        "value": F.when(F.col("bucket").isNull(), 0.0).otherwise(F.exp((F.col("bucket") + 0.5) * math.log1p(BUCKET_WIDTH)))})
    at = lambda share: F.min(F.when(F.col("rank") >= share * F.col("total"), F.col("value")))
    return ranked.groupBy(*keys).agg(F.max("total").alias("n"), at(0.25).alias("low"), at(0.75).alias("high"))


def adaptive_limits(measured: DataFrame, min_docs: int = 100, reach: float = 3.0) -> DataFrame:
    """Lower and upper limits of each measure per language and source.

    Quantile sketches are built per language and source: counts of documents by buckets of relative
    width, which merge by addition and come out the same in every run.  Those of a language are merged for its
    sources with fewer than `min_docs` documents.  A limit lies `reach` interquartile ranges (and the
    measure's slack) outside the quartiles, so it follows the group and refuses no fixed share of it.
    """
    bucket = lambda m: F.when(F.col(m) > 0, F.floor(F.log(m) / math.log1p(BUCKET_WIDTH)).cast("int"))
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), bucket(m).alias("bucket")) for m in SLACK]))
    sketches = materialize(
        measured.select("lang", "source", values.alias("v")).groupBy("lang", "source", "v.measure", "v.bucket").agg(F.count(F.lit(1)).alias("n")),
        "quality-sketches")
    langs = quartiles(sketches, "lang").select(
        F.col("lang").alias("__lang"), F.col("measure").alias("__measure"), F.col("low").alias("all_low"), F.col("high").alias("all_high"))
    joined = quartiles(sketches, "lang", "source").join(langs, F.col("lang").eqNullSafe(F.col("__lang")) & (F.col("measure") == F.col("__measure")))
    low, high = (F.when(F.col("n") >= min_docs, F.col(q)).otherwise(F.col(f"all_{q}")) for q in ("low", "high"))
    of = lambda m, value: F.max(F.when(F.col("measure") == m, value))
    limits = []
    for m, slack in SLACK.items():
        margin = (high - low + slack) * reach
        limits += [of(m, low - margin).alias(f"low_{m}"), of(m, high + margin).alias(f"high_{m}")]
    return joined.groupBy("lang", "source").agg(*limits)


def judge_quality(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """One row per document: its counts, base_failed, kept and the names of the measures outside their limits.

    The base rule refuses texts under `min_words` words or with over half of their words in repeated
    windows.  The others are held against the limits of their language and source, which all
    documents that pass the base rule set.  Null languages and sources form groups of their own.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    measured = materialize(
        text_measures(docs).withColumns({
            "base_failed": failed, "symbol_share": share("n_symbols", "n_words"), "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")}), "text-measures")
    limits = adaptive_limits(measured.where(~F.col("base_failed"))).withColumnsRenamed({"lang": "__lang", "source": "__source"})
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source")), "left")
    outside = F.array_compact(F.array(*[F.when(~F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")), F.lit(m)) for m in SLACK]))
    return joined.withColumn("outside", outside).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("outside") == 0)).alias("kept"), "outside")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the counts behind the quality rules and whether the document is kept."""
    return judge_quality(read(spark, base_dir, "documents"))
