"""Labels the language of texts word by word, also where a text mixes languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.llm.common import read, without
from solarledger.llm.text_arrays import chunks, code_points, runs

# First code point of each script's main ranges; a letter belongs to the last range that starts at or before it.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"), (0x0B80, "Tamil"), (0x0C00, "other"),
    (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"),
    (0xFB00, "other"), (0x20000, "Han"),
]
RANGE_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_RANGE = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
BUCKETS = 1 << 16
CHUNK_CHARS = 1_000_000
UNKNOWN = "und"
SPANS = "array<struct<first_word: int, n_words: int, lang: string>>"
SCHEMA = f"doc_id long, lang_pred string, score double, spans {SPANS}"
SPAN_TYPE = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of hashed letter triples per language, and the languages that use each script."""

    langs: list[str]
    triples: np.ndarray  # BUCKETS x languages, float32
    scripts: np.ndarray  # scripts x languages, bool


@cache
def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of letters, lower case) of all texts.

    Returns the bucket of the letter triple around each letter, the index of each word's first letter
    among all letters, its number of letters, its text and its script.
    """
    lowered = [t.lower() for t in texts]
    codes, text_starts = code_points(lowered)
    letters = letter_table()[codes]
    starts, ends = runs(letters)
    at = np.flatnonzero(letters)
    # Neighbours outside the word count as a border; every text ends in a line feed, so at + 1 exists.
    code = np.where(letters, codes, 0).astype(np.uint64)
    before = np.where(at > 0, code[at - 1], 0).astype(np.uint64)
    mixed = (before * np.uint64(0x9E3779B1) + code[at]) * np.uint64(0x85EBCA77) + code[at + 1]
    bucket = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    lengths = ends - starts
    script = SCRIPT_OF_RANGE[np.searchsorted(RANGE_STARTS, codes[starts], "right") - 1]
    return bucket, np.cumsum(lengths) - lengths, lengths, np.searchsorted(text_starts, starts, "right") - 1, script


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how often each language has each triple bucket (0 and up) and each script (below 0)."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=object)
        for part in chunks(texts, CHUNK_CHARS):
            bucket, _, lengths, text, script = letter_words(texts[part])
            lang_of_word = langs[part][text]
            for lang in set(lang_of_word):
                own = lang_of_word == lang
                total = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
                total[:BUCKETS] += np.bincount(bucket[np.repeat(own, lengths)], minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(script[own], minlength=len(SCRIPT_NAMES))
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "feature": used, "n": total[used]})


def fit(labelled: DataFrame, docs_per_lang: int = 2000, min_script_share: float = 0.01) -> LanguageModel:
    """Learn from the whole texts of about `docs_per_lang` documents a language (columns doc_id, text, lang).

    The sample is chosen by a hash of doc_id and does not grow with the input; neither does the model,
    of which the driver receives one row per language and feature.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_lang / n))])
    draw = F.xxhash64(F.lit(5), "doc_id") / 2.0**64 + 0.5
    sample = known.where(draw <= F.element_at(share, F.col("lang"))).select("text", "lang")
    counts = (sample.mapInArrow(count_features, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(langs)))
    table[counts["feature"], pd.Categorical(counts["lang"], langs).codes] = counts["n"]
    triples, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
    return LanguageModel(langs, np.log(triples / triples.sum(axis=0)).astype(np.float32), scripts > min_script_share * scripts.sum(axis=0))


def viterbi(scores: np.ndarray, first: np.ndarray, size: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, where each change of language between words costs `penalty`.

    Texts advance together, one word a step: those with the most words first, so that those still
    running are always a leading slice.
    """
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    origin = np.empty(scores.shape, np.int8)
    path = np.empty(len(scores), np.int8)
    best = scores[first]
    states = np.arange(scores.shape[1], dtype=np.int8)
    running = np.searchsorted(-size, -np.arange(size[0] + 1), "left")  # texts with more than so many words
    for step in range(1, size[0]):
        n = running[step]
        top = best[:n].argmax(axis=1)
        jump = best[np.arange(n), top] - penalty
        changed = jump[:, None] > best[:n]
        at = first[:n] + step
        origin[at] = np.where(changed, top[:, None], states)
        best[:n] = np.where(changed, jump[:, None], best[:n]) + scores[at]
    state = best.argmax(axis=1).astype(np.int8)
    for step in range(size[0] - 1, -1, -1):
        n = running[step]
        at = first[:n] + step
        path[at] = state[:n]
        if step:
            state[:n] = origin[at, state[:n]]
    return path


def label(texts: list[str], model: LanguageModel, penalty: float) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """Language, score and spans of each text."""
    langs = np.full(len(texts), UNKNOWN, dtype=object)
    score, spans = np.zeros(len(texts)), [[] for _ in texts]
    bucket, first_letter, lengths, text, script = letter_words(texts)
    if not len(text) or not model.langs:
        return langs, score, spans
    words = np.add.reduceat(model.triples[bucket], first_letter, axis=0)
    allowed = model.scripts[script]
    words[~allowed & allowed.any(axis=1)[:, None]] -= 1e4
    size = np.bincount(text, minlength=len(texts))
    has = np.flatnonzero(size)
    first = (np.cumsum(size) - size)[has]
    path = viterbi(words, first, size[has], penalty)
    letters = np.zeros((len(texts), len(model.langs)))
    np.add.at(letters, (text, path), lengths)
    langs[has] = np.array(model.langs, dtype=object)[letters[has].argmax(axis=1)]
    score[has] = letters[has].max(axis=1) / letters[has].sum(axis=1)
    change = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    place = change - (np.cumsum(size) - size)[text[change]]
    for t, at, n, state in zip(text[change], place, np.diff(change, append=len(path)), path[change], strict=True):
        spans[t].append({"first_word": at, "n_words": n, "lang": model.langs[state]})
    return langs, score, spans


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """One row per document: lang_pred, score (share of letters in that language) and its language spans.

    Words are runs of letters.  Their script narrows the languages that compete, letter triples score
    each word, and the cheapest path through all words of the whole text labels them; `penalty` is
    the log-likelihood that a change of language must gain.  `und`, score 0 and no spans stand for
    null texts and texts without a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for part in chunks(texts, CHUNK_CHARS):
                langs, score, spans = label(texts[part], shared.value, penalty)
                yield pa.RecordBatch.from_arrays(
                    [ids[part], pa.array(langs, pa.string()), pa.array(score), pa.array(spans, SPAN_TYPE)],
                    ["doc_id", "lang_pred", "score", "spans"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents, all columns kept, whose main language has at least `min_score` of their letters.

    The model is learned from those of them that name their language.  Texts without a letter go.
    """
    found = identify(docs, fit(docs))
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_score)).select("doc_id"), "unidentified")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: whether it was held out of the training data, its predicted language and the score."""
    docs = read(spark, base_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
