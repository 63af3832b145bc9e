"""Finds benchmark questions in documents, also where their numbers, names or units were exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarledger.functions.joins import broadcast_within
from solarledger.llm.common import let, read, without
from solarledger.sources.storage import materialize

WINDOW = 8
# Items of fewer words are searched word for word, those of fewer characters too not at all: they would match anything.
MIN_WORDS = 5
MIN_CHARS = 12
# Units recognised after a number.
UNITS = (
    "mm cm dm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t oz lb lbs pound pounds ml cl l liter liters litre litres "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "cent cents dollar dollars usd euro euros eur percent mph kmh w kw kwh v volt volts degrees"
).split()
NAME, UNIT = "\u0001", "\u0002"


def marked_words(text: Column) -> Column:
    """The text in lower case with its slots marked: names by one control character, units by another.

    A name is a capitalised word after a lower-case word or a comma, so the start of a sentence is
    none.  Numbers keep their decimal and thousands signs as underscores and so stay one word.
    """
    whole = F.regexp_replace(text, r"(\d)[.,](?=\d)", "$1_")
    named = F.regexp_replace(whole, r"\p{Lu}(?<=[\p{Ll},;] .)(?=\p{Ll})", f"{NAME}$0")
    return F.regexp_replace(F.lower(named), rf"(?<=\d) ?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f" {UNIT}$1")


def tokens(marked: Column) -> Column:
    return F.filter(F.split(marked, rf"[^\p{{L}}\p{{N}}_{NAME}{UNIT}]+"), lambda w: w != "")


def plain_words(text: Column) -> Column:
    """The words of a text as they are, in lower case."""
    return tokens(F.lower(F.regexp_replace(text, r"(\d)[.,](?=\d)", "$1_")))


def template(marked: Column) -> Column:
    """Marked text with each slot's value removed: only its type stays."""
    bare = F.regexp_replace(marked, rf"([{NAME}{UNIT}])[\p{{L}}\p{{N}}_]+", "$1")
    return F.regexp_replace(bare, r"(?<![\p{L}\p{N}_])\d[\d_]*(?![\p{L}\p{N}_])", "0")


def is_slot(word: Column) -> Column:
    return word.rlike(rf"^(?:[{NAME}{UNIT}]|\d[\d_]*$)")


def window_hashes(words: Column, width: int) -> Column:
    last = F.size(words) - width
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, width))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per template window of each item: width, hash, item_id, n_windows and the window's slots (place, value).

    Items of fewer than WINDOW words form one window, without slots if they have fewer than MIN_WORDS.
    Windows with fewer than three literal words are left out, unless an item has no other.
    """
    marked = benchmark.where("item_id is not null and text is not null").select("item_id", "text", marked_words(F.col("text")).alias("m"))
    worded = marked.select("item_id", "text", tokens(F.col("m")).alias("values"), tokens(template(F.col("m"))).alias("words"))
    short = worded.where((F.size("words") < MIN_WORDS) & (F.length("text") >= MIN_CHARS)).select(
        "item_id", F.transform(plain_words(F.col("text")), lambda w: F.lit("")).alias("values"), plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    long = worded.where(F.size("words") >= MIN_WORDS).drop("text")
    sized = long.union(short).withColumn("width", F.least(F.size("words"), F.lit(WINDOW)))
    windows = sized.select("item_id", "width", "values", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)).alias("at"))
    own = windows.select(
        "item_id", "width", "at", F.slice("words", F.col("at"), F.col("width")).alias("words"), F.slice("values", F.col("at"), F.col("width")).alias("values"))
    own = own.select("item_id", "width", "at", F.xxhash64("words").alias("hash"),
                     F.filter(F.transform("values", lambda v, i: F.struct(i.alias("place"), v.alias("value"))), lambda s: is_slot(s["value"])).alias("slots"))
    literal = F.col("width") - F.size("slots")
    best = own.groupBy("item_id").agg(F.max(literal).alias("best"))
    useful = own.join(best, "item_id").where(literal >= F.least(F.lit(3), "best")).drop("best")
    counts = useful.groupBy("item_id").agg(F.count_distinct("hash").alias("n_windows"))
    return useful.join(counts, "item_id")


def item_templates(items: DataFrame) -> DataFrame:
    """item_id, template (the least item with the same windows) and answers, a hash of the item's slot values."""
    slots = F.transform("slots", lambda s: F.struct((F.col("at") + s["place"]).alias("pos"), s["value"].alias("value")))
    own = items.groupBy("item_id").agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("at", "width", "hash")))).alias("windows"),
        F.xxhash64(F.sort_array(F.array_distinct(F.flatten(F.collect_list(slots))))).alias("answers"))
    return own.select("item_id", F.min("item_id").over(Window.partitionBy("windows")).alias("template"), "answers")


def occurrences(hits: DataFrame) -> DataFrame:
    """Each window found, once for every `part` of its document that may be one occurrence of the item.

    These are the whole document, the windows at one distance from their place in the item, and those from
    one start of the item to the next, which also holds an occurrence that gained or lost a word.
    """
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("spot", "at")
    starts = hits.withColumn("start", F.coalesce((F.col("at") <= F.lag("at").over(in_order)).cast("long"), F.lit(0).cast("long")))
    parts = [(0, F.lit(0)), (1, F.col("spot") - F.col("at")), (2, F.col("run"))]
    return starts.withColumn("run", F.sum("start").over(in_order)).withColumn(
        "part", F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), n.cast("long").alias("n")) for kind, n in parts]))).drop("start", "run")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, min_consistency: float = 0.6) -> DataFrame:
    """One row per leaked item of a document: doc_id, item_id, share of its windows found, consistency and exact.

    Every window of every text is turned into a template and looked up among the benchmark's; they are
    broadcast while their counted number allows it, else joined by hash.  An item counts as leaked when
    at least `min_share` of its distinct windows occur and its slots were filled consistently: at least
    `min_consistency` of its slot values always became the same value, in the whole document or in one
    occurrence that has `min_share` of the windows itself.  `exact` tells items with an exact copy from
    those only re-parameterised.  Items that differ in their slots' values only are searched once, as one
    template: a document has a row for each of them it copies exactly, else one for the first, so rows
    grow with what documents hold and not with the items alike.  Null texts and ids hold no leak; empty
    tables give no rows.
    """
    every = materialize(benchmark_windows(benchmark), "benchmark-windows")
    templates = materialize(item_templates(every), "benchmark-templates")
    items = materialize(every.join(templates.where("item_id = template").select("item_id"), "item_id", "left_semi"), "benchmark-windows")
    n_items = items.count()
    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    widths = [r["width"] for r in items.select("width").distinct().orderBy("width").collect()] or [WINDOW]
    short = [w for w in widths if w < MIN_WORDS]
    hashes = let(tokens(template(marked_words(F.col("text")))),
                 lambda words: F.array(*[window_hashes(words, w) for w in widths if w >= MIN_WORDS]).cast("array<array<long>>"))
    if short:
        hashes = F.concat(let(plain_words(F.col("text")), lambda words: F.array(*[window_hashes(words, w) for w in short])), hashes)
    keys = broadcast_within(items.select("width", "hash").distinct(), n_items)
    per_width = known.select("doc_id", F.posexplode(hashes).alias("nth", "hashes"))
    hits = (per_width.select("doc_id", "nth", F.posexplode("hashes").alias("spot", "hash"))
            .select("doc_id", F.get(F.array(*map(F.lit, widths)), F.col("nth")).alias("width"), "spot", "hash")
            .join(keys, ["width", "hash"]))
    hits = materialize(hits, "template-hits")
    found = hits.join(broadcast_within(items, n_items), ["width", "hash"])
    shares = found.groupBy("doc_id", "item_id").agg(F.count_distinct("hash").alias("n"), F.first("n_windows").alias("n_windows"))
    leaked = materialize(shares.select("doc_id", "item_id", (F.col("n") / F.col("n_windows")).alias("share")).where(F.col("share") >= min_share), "template-leaks")
    place = ["doc_id", "item_id", "part"]
    parts = materialize(occurrences(found.join(leaked.drop("share"), ["doc_id", "item_id"]).select("doc_id", "item_id", "spot", "at", "hash", "n_windows", "slots")), "leak-parts")
    whole = (parts.groupBy(*place).agg((F.count_distinct("hash") / F.first("n_windows")).alias("part_share"))
             .where(F.col("part_share") >= min_share).drop("part_share"))
    # Only documents with slots to check are tokenised again, now with their values; the others' texts aren't shuffled.
    slotted = parts.where(F.size("slots") > 0)
    unsure = materialize(slotted.select("doc_id").distinct(), "documents-with-slots")
    values = known.join(broadcast_within(unsure, unsure.count(), limit=1_000_000), "doc_id", "left_semi").select(
        "doc_id", tokens(marked_words(F.col("text"))).alias("values"))
    filled = slotted.select(*place, "spot", "at", F.explode("slots").alias("slot")).select(
        *place, (F.col("spot") + F.col("slot.place")).alias("spot"), (F.col("at") + F.col("slot.place")).alias("pos"), F.col("slot.value").alias("asked")).distinct()
    pairs = filled.join(values, "doc_id").select(*place, "asked", "pos", F.get("values", F.col("spot")).alias("given"))
    by_value = pairs.groupBy(*place, "asked").agg(
        F.min("given").alias("least"), F.max("given").alias("greatest"), F.collect_set(F.struct("pos", F.col("given").alias("value"))).alias("answers"))
    checked = by_value.groupBy(*place).agg(
        F.avg((F.col("least") == F.col("greatest")).cast("int")).alias("consistency"),
        F.bool_and((F.col("least") == F.col("asked")) & (F.col("greatest") == F.col("asked"))).alias("exact"),
        F.xxhash64(F.sort_array(F.flatten(F.collect_list("answers")))).alias("answers"))
    same = templates.groupBy("template", "answers").agg(F.min("item_id").alias("same"))
    passed = (whole.join(checked, place, "left").where(F.coalesce("consistency", F.lit(1.0)) >= min_consistency)
              .withColumnRenamed("item_id", "template").join(broadcast_within(same, n_items), ["template", "answers"], "left")
              .select("doc_id", "template", F.coalesce("same", "template").alias("item_id"), F.coalesce("consistency", F.lit(1.0)).alias("consistency"),
                      (F.col("same").isNotNull() | F.coalesce("exact", F.lit(True))).alias("exact"))
              .groupBy("doc_id", "template", "item_id").agg(F.max("consistency").alias("consistency"), F.bool_or("exact").alias("exact")))
    best = F.max("exact").over(Window.partitionBy("doc_id", "template"))
    return (passed.withColumn("best", best).where(F.col("exact") == F.col("best"))
            .join(leaked.withColumnRenamed("item_id", "template"), ["doc_id", "template"])
            .select("doc_id", "item_id", "share", "consistency", "exact"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, without those that hold a benchmark item."""
    return without(docs, find_leaks(docs, benchmark).select("doc_id"), "leaking-documents")


def benchmark_leak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document that holds a benchmark item: the item, how much of it was found and whether it is an exact copy."""
    return find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
