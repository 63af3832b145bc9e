"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from solarledger.llm.importance_sample import importance_sample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grams(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def by_hand(docs, target, percent):
    """doc_id: (n_features, weight, score, rank), counting every feature of every text one by one."""
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(grams(text)[1])
    for text in target:
        t.update(grams(text)[1])
    all_s, all_t = s.total(), t.total()
    found, eligible = {}, []
    for doc_id, text in docs:
        n_words, own = grams(text)
        gain = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in own)
        weight = gain // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found[doc_id] = [len(own), weight, score, None]
        if n_words >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[:len(eligible) * percent // 100], 1):
        found[doc_id][3] = rank
    return {doc_id: tuple(values) for doc_id, values in found.items()}


def test_matches_counting_one_by_one(spark):
    draw = random.Random(3)
    vocabulary = ["Sun", "sun", "grid", "Žalia", "ÉTÉ", "été", "42", "x-ray", "𝒳", "a_b", "kWh"]

    def line():
        return " ".join(draw.choices(vocabulary, k=draw.randrange(0, 15)))

    shared = [line() for _ in range(5)]
    docs = [(i, "\n".join(draw.choice([line(), *shared]) for _ in range(draw.randrange(1, 8)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "\n \n!\n"), (203, "one"), (204, "grid " * 60_000), (205, docs[0][1]), (206, "end\n\n\nstart\r\nagain")]
    target = [line() + "\n" + line() for _ in range(10)] + [None, ""]
    for percent in (25, 100, 0):
        got = importance_sample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string"), percent)
        assert {row.doc_id: tuple(row)[1:] for row in got.collect()} == by_hand(docs, target, percent)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert importance_sample(none, docs).isEmpty()
    assert importance_sample(docs, none, percent=100).first().rank == 1
