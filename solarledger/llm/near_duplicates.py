"""Groups near-duplicate documents by ProbMinHash signatures of weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.functions.joins import broadcast_within
from solarledger.llm.common import read, without
from solarledger.llm.text_arrays import STEP, chunks, code_points, hash_runs, runs, scramble
from solarledger.sources.storage import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
# Candidates with fewer equal registers can be left out: at a similarity of 0.8, 51 of 64 are equal on average, with a deviation of 3.2.
MIN_EQUAL = 40
# Characters of an open bucket's texts that meet in one task, about twice as many at most; a text counts as a thousand more.
BLOCK_CHARS = 3_000_000
CHUNK_CHARS = 1_000_000
SPACE_CODES = np.array([9, 10, 11, 12, 13, 32], dtype=np.uint32)


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and count of each distinct shingle of five lower-case words.

    Texts of fewer words have one shingle of all their words; blank texts have none.
    """
    codes, text_starts = code_points([t.lower() for t in texts])
    starts, ends = runs(~np.isin(codes, SPACE_CODES))
    word = hash_runs(codes, starts, ends)
    text = np.searchsorted(text_starts, starts, "right") - 1
    n_words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    n_shingles = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), n_shingles)
    at = np.arange(n_shingles.sum()) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + first[owner]
    end = (first + n_words)[owner]
    shingle = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = at + i < end
        shingle = scramble(shingle + np.where(inside, word[np.minimum(at + i, max(len(word) - 1, 0))], 0).astype(np.uint64) + STEP) if len(word) else shingle
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | np.concatenate((np.ones(min(len(shingle), 1), bool), shingle[1:] != shingle[:-1])))
    return owner[new], shingle[new], np.diff(new, append=len(shingle))


def signatures(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """ProbMinHash signature of each text (texts x registers), and which texts have one.

    Every shingle is a Poisson process with its weight as rate, whose arrivals fall into random
    registers; a register keeps the shingle that reached it first.  A shingle stops once its latest
    arrival is later than the first arrivals of all registers.  The share of equal registers of two
    texts estimates the probability Jaccard similarity of their weighted shingles.
    """
    owner, key, weight = weighted_shingles(texts)
    has = np.bincount(owner, minlength=len(texts)) > 0
    soonest = np.full(len(texts) * REGISTERS, np.inf)
    holder = np.zeros(len(texts) * REGISTERS, np.uint64)
    time, done, block = np.zeros(len(owner)), 0, 1
    while len(owner):
        arrival = np.arange(done + 1, done + block + 1, dtype=np.uint64)
        drawn = scramble(key[:, None] + arrival * STEP)
        gap = -np.log(((drawn >> np.uint64(11)) + np.uint64(1)).astype(np.float64) / 2.0**53) / weight[:, None]
        times = time[:, None] + np.cumsum(gap, axis=1)
        register = (scramble(drawn + STEP) % np.uint64(REGISTERS)).astype(np.int64) + owner[:, None] * REGISTERS
        np.minimum.at(soonest, register.ravel(), times.ravel())
        won = times == soonest[register]
        holder[register[won]] = np.broadcast_to(key[:, None], won.shape)[won]
        time = times[:, -1]
        on = time <= soonest.reshape(-1, REGISTERS).max(axis=1)[owner]
        owner, key, weight, time = owner[on], key[on], weight[on], time[on]
        done, block = done + block, min(2 * block, 64) if done else 1
    return holder.reshape(-1, REGISTERS), has


def band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, one hash per band of its signature (none for texts without words) and the registers' lowest bytes."""
    numbers = np.arange(1, BANDS + 1, dtype=np.uint64) * STEP
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for part in chunks(texts, CHUNK_CHARS):
            registers, has = signatures(texts[part])
            bands = np.broadcast_to(numbers, (len(has), BANDS))
            for row in range(ROWS):
                bands = scramble(bands + registers[:, row::ROWS])
            ends = np.concatenate(([0], np.cumsum(has * BANDS))).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, bands[has].ravel().view(np.int64))
            lowest = (registers & np.uint64(255)).astype(np.uint8).view(np.int8).ravel()
            sketches = pa.ListArray.from_arrays(np.arange(len(has) + 1, dtype=np.int32) * REGISTERS, lowest)
            rest = [batch.column(c)[part] for c in ("doc_id", "h1", "h2", "chars")]
            yield pa.RecordBatch.from_arrays([*rest, lists, sketches], ["doc_id", "h1", "h2", "chars", "bands", "sketch"])


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The greater of the probability Jaccard similarity of two weighted shingle sets and their plain Jaccard similarity."""
    shared, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    x, y = a[1][at_a].astype(float), b[1][at_b].astype(float)
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    # For each shared shingle i: the sum over all j of max(x_j / x_i, y_j / y_i), by prefix sums in order of x / y.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    y_up_to, x_after = np.cumsum(y), x.sum() - np.cumsum(x)
    weighted = (1 / ((x_after + only_a) / x + (y_up_to + only_b) / y)).sum()
    return max(weighted, len(shared) / (len(a[0]) + len(b[0]) - len(shared)))


def similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts are at least THRESHOLD similar."""
    for batch in batches:
        a_texts, b_texts = batch.column("a_text").to_pylist(), batch.column("b_text").to_pylist()
        texts = list(dict.fromkeys(a_texts + b_texts))
        place = {text: i for i, text in enumerate(texts)}
        sets = []
        for part in chunks(texts, CHUNK_CHARS):
            owner, key, weight = weighted_shingles(texts[part])
            cuts = np.searchsorted(owner, np.arange(1, part.stop - part.start))
            sets += zip(np.split(key, cuts), np.split(weight, cuts), strict=True)
        good = [similarity(sets[place[s]], sets[place[t]]) >= THRESHOLD for s, t in zip(a_texts, b_texts, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def components(links: DataFrame) -> DataFrame:
    """The least id reachable from each linked id: columns id, label.

    Each round gives every id the least label among its neighbours and then that label's own label,
    so chains shorten by half; rounds end when no label changes.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "near-edges")
    labels = materialize(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")), "near-labels")
    while True:
        near = (edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near")))
        step = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        onward = step.select(F.col("id").alias("__id"), F.col("label").alias("onward"))
        new = materialize(step.join(onward, F.col("label") == F.col("__id")).select("id", "old", F.least("label", "onward").alias("label")), "near-labels")
        labels = new.drop("old")
        if new.where("old <> label").isEmpty():
            return labels


def hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's hub, the member with most company, and its other members, where their signatures mostly agree."""
    hubs = materialize(members.groupBy("bucket").agg(F.max(F.struct("company", "id", "sketch")).alias("hub")), "hubs")
    apart = members.join(broadcast_within(hubs, hubs.count(), limit=200_000), "bucket").where(F.col("id") != F.col("hub.id"))
    equal = F.filter(F.zip_with("sketch", "hub.sketch", lambda x, y: x == y), lambda same: same)
    return apart.where(F.size(equal) >= MIN_EQUAL).select(F.least("hub.id", "id").alias("a"), F.greatest("hub.id", "id").alias("b")).distinct()


def open_blocks(labelled: DataFrame) -> DataFrame:
    """Members of buckets with several labels, dealt to blocks in which each two of different labels meet: bucket, x, y, id, label, sketch.

    The largest group of a bucket meets the others only, so its own members cost no comparison.
    Buckets with the same members in the same groups, as copies have for most bands, count as one.
    """
    groups = labelled.groupBy("bucket", "label").agg(
        F.count(F.lit(1)).alias("size"), F.sum("chars").alias("chars"),
        *[F.sum(F.xxhash64(F.lit(salt), "id", "label").cast("decimal(20,0)")).alias(salt) for salt in ("one", "two")])
    buckets = groups.groupBy("bucket").agg(F.max(F.struct("size", "label", "chars")).alias("top"), F.sum("size").alias("size"),
                                           F.sum("chars").alias("chars"), F.sum("one").alias("one"), F.sum("two").alias("two"))
    several = buckets.where(F.col("size") > F.col("top.size")).groupBy("size", "one", "two").agg(F.min(F.struct("bucket", "top", "chars")).alias("b")).select("b.*")
    n_top = F.ceil(F.col("top.chars") / BLOCK_CHARS).cast("int")
    n_rest = F.ceil((F.col("chars") - F.col("top.chars")) / BLOCK_CHARS).cast("int")
    dealt = labelled.select("bucket", "id", "label", "sketch").join(several.select("bucket", F.col("top.label").alias("top"), n_top.alias("n_top"), n_rest.alias("n_rest")), "bucket")
    in_top = F.col("label") == F.col("top")
    dealt = dealt.withColumn("own", F.pmod(F.hash("id"), F.when(in_top, F.col("n_top")).otherwise(F.col("n_rest"))))
    block = lambda x, y: F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))
    with_top = F.transform(F.sequence(F.lit(0), F.col("n_top") - 1), lambda i: block(i, F.col("own")))
    others = F.filter(F.sequence(F.lit(0), F.col("n_rest") - 1), lambda i: i != F.col("own"))
    with_rest = F.transform(others, lambda i: block(-1 - F.least(i, "own"), F.greatest(i, "own")))
    of_top = F.transform(F.sequence(F.lit(0), F.col("n_rest") - 1), lambda i: block(F.col("own"), i))
    return dealt.select("bucket", "id", "label", "sketch", F.explode(F.when(in_top, of_top).otherwise(F.concat(with_top, with_rest))).alias("at")).select(
        "bucket", "at.x", "at.y", "id", "label", "sketch")


class Groups:
    """Which members of a block are connected so far."""

    def __init__(self, labels: np.ndarray):
        self.of = np.unique(labels, return_inverse=True)[1].tolist()
        self.parent = list(range(len(self.of)))

    def find(self, member: int) -> int:
        at = self.of[member]
        while self.parent[at] != at:
            self.parent[at] = at = self.parent[self.parent[at]]
        return at

    def join(self, a: int, b: int) -> None:
        self.parent[self.find(a)] = self.find(b)


def block_links(members: pa.Table) -> pa.Table:
    """Links (a, b) that connect the members of a block whose texts are similar, one less than it joins groups.

    Two members of different groups are compared if their signatures agree in at least MIN_EQUAL
    registers.  One pass over the shingles of the whole block compares a member with all others.
    """
    ids, sets = members["id"].to_numpy(), []
    texts = [t or "" for t in members["text"].to_pylist()]
    for part in chunks(texts, CHUNK_CHARS):
        owner, key, weight = weighted_shingles(texts[part])
        cuts = np.searchsorted(owner, np.arange(1, part.stop - part.start))
        sets += zip(np.split(key, cuts), np.split(weight, cuts), strict=True)
    sketches = np.ascontiguousarray(members["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, REGISTERS).T)
    sizes = np.array([len(keys) for keys, _ in sets])
    starts = np.cumsum(sizes) - sizes
    number = np.unique(np.concatenate([keys for keys, _ in sets]), return_inverse=True)[1]
    repeats = np.array([len(weights) > 0 and weights.max() > 1 for _, weights in sets])
    own, groups, links = np.zeros(len(number), bool), Groups(members["label"].to_numpy()), []
    for i in range(len(ids) - 1):
        close = i + 1 + np.flatnonzero((sketches[:, i, None] == sketches[:, i + 1:]).sum(axis=0) >= MIN_EQUAL)
        close = [j for j in close.tolist() if groups.find(i) != groups.find(j)]
        if not close:
            continue
        mine = number[starts[i]:starts[i] + sizes[i]]
        own[mine] = True
        shared = np.add.reduceat(own[number], starts)[close]
        own[mine] = False
        alike = shared / (sizes[i] + sizes[close] - shared)
        for j, plain in zip(close, alike, strict=True):
            if groups.find(i) != groups.find(j) and (plain >= THRESHOLD or ((repeats[i] or repeats[j]) and similarity(sets[i], sets[j]) >= THRESHOLD)):
                groups.join(i, j)
                links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def block_level_links(labelled: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts of different groups that share a bucket, enough to connect all of them.

    Texts travel to the blocks they are compared in, and only links that join two groups come back,
    so the rows grow with the members of a bucket and not with its pairs.
    """
    blocks = materialize(open_blocks(labelled), "near-blocks")
    return materialize(blocks.join(chosen_texts(blocks.select("id"), texts), "id").groupBy("bucket", "x", "y").applyInArrow(
        block_links, "a long, b long"), "near-links")


def chosen_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of `texts` with one of the ids, stored; other texts aren't shuffled."""
    needed = materialize(ids.distinct().toDF("__id"), "candidate-ids")
    return materialize(texts.join(broadcast_within(needed, needed.count(), limit=1_000_000), F.col("id") == F.col("__id")).drop("__id"), "candidate-texts")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar; only texts of documents in a pair are shuffled."""
    own = chosen_texts(pairs.select("a").union(pairs.select("b")), texts)
    with_texts = pairs.join(own.toDF("b", "b_text"), "b").join(own.toDF("a", "a_text"), "a").select("a", "b", "a_text", "b_text")
    return materialize(with_texts.mapInArrow(similar_pairs, "a long, b long"), "near-links")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the least doc_id of its group of near duplicates.

    Equal texts form one text, which its least doc_id stands for.  Texts that share a band of their
    signatures are candidates; in each such bucket all members are held against one hub, the member
    with most company over all its buckets, as copies resemble their original more than one another.
    In buckets whose members aren't all connected, each two members of different groups are then compared
    in blocks: pairs whose weighted signatures mostly agree are verified on their whole texts unless they
    are connected already.  Null texts stay alone; rows without a doc_id are left out.
    """
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    hashed = known.select("doc_id", "text", (F.coalesce(F.length("text"), F.lit(0)) + 1000).alias("chars"), F.when(F.col("text").isNull(), F.col("doc_id")).otherwise(F.xxhash64("text")).alias("h1"),
                          F.when(F.col("text").isNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(F.lit(1), "text")).alias("h2"))
    signed = materialize(hashed.mapInArrow(band_hashes, "doc_id long, h1 long, h2 long, chars int, bands array<long>, sketch array<tinyint>"), "signatures")
    firsts = materialize(signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("id")), "distinct-texts")
    members = signed.select("doc_id", F.explode("bands").alias("bucket")).join(firsts.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialize(members.join(crowded, "bucket").select("bucket", F.col("doc_id").alias("id"), "size"), "buckets")
    company = shared.groupBy(F.col("id").alias("doc_id")).agg(F.sum("size").alias("company"))
    own = signed.join(company, "doc_id").select(F.col("doc_id").alias("id"), "company", "sketch", "chars")
    rows = materialize(shared.drop("size").join(own, "id"), "bucket-members")
    texts = known.toDF("id", "text")
    links = verified(materialize(hub_pairs(rows), "near-candidates"), texts)
    labelled = rows.withColumn("label", F.col("id"))
    if not links.isEmpty():
        labels = components(links).toDF("__id", "__label")
        labelled = labelled.join(labels, F.col("id") == F.col("__id"), "left").withColumn("label", F.coalesce("__label", "label"))
    links = links.union(block_level_links(labelled, texts))
    labels = None if links.isEmpty() else components(links)
    classes = firsts
    if labels is not None:
        classes = firsts.join(labels.toDF("__id", "label"), F.col("id") == F.col("__id"), "left").select("h1", "h2", F.coalesce("label", "id").alias("id"))
    return signed.select("doc_id", "h1", "h2").join(classes, ["h1", "h2"]).select("doc_id", F.col("id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, with only the least doc_id of each group of near duplicates.

    Rows without a doc_id stay, and so do all rows of the doc_id that stays.
    """
    return without(docs, near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id"), "near-copies")


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the least doc_id of its group of near-duplicate documents."""
    return near_duplicate_classes(read(spark, base_dir, "documents"))
