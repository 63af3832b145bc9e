"""Finds credentials in texts and tells widely copied examples from those of a single owner."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.llm.common import read
from solarledger.sources.storage import materialize

# Letters are matched in either case by name, as case folding would also match letters outside ASCII.
ASSIGN = re.compile(
    "(" + "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word) for word in ("password", "passwd", "secret", "token", "api_?key"))
    + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Self-describing credentials beyond the base patterns: signed web tokens, provider tokens and private keys.
WEB_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
PROVIDER = re.compile(r"(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----")
KINDS = ("assign", "access", "hex", "webtoken", "provider", "privatekey")
N_BASE = 3
PLACEHOLDER = re.compile(r"example|sample|dummy|changeme|placeholder|your|xxxx|0{6}|1234567", re.IGNORECASE)

SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value_hash", pa.string()), ("random", pa.bool_())])
SCHEMA = "doc_id long, repository string, owner string, spans array<struct<kind: int, start: int, end: int, value_hash: string, random: boolean>>"


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and value of every match, by start and kind."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    for kind, pattern, hint in ((1, ACCESS, "AKIA"), (2, HEX, ""), (3, WEB_TOKEN, "eyJ"), (4, PROVIDER, ""), (5, PRIVATE_KEY, "PRIVATE KEY")):
        if hint in text:
            found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text)]
    return sorted(found)


def looks_random(value: str) -> bool:
    """Whether a value has the variety of a generated credential and none of the usual placeholder words."""
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return entropy >= 3.0 and not PLACEHOLDER.search(value)


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            [{"kind": kind, "start": start, "end": end, "value_hash": hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest(), "random": looks_random(value)}
             for start, kind, end, value in find_secrets(text or "")]
            for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "repository", "owner")), pa.array(spans, pa.list_(SPAN))], ["doc_id", "repository", "owner", "spans"])


def secret_spans(docs: DataFrame, min_owners: int = 3) -> DataFrame:
    """One row per document: doc_id, spans and counts of the verdicts over its distinct values.

    `docs` has doc_id, text, repository and owner.  Only hashes of values leave the scan.  Over the
    whole corpus each hash is counted by distinct repositories and owners: a value that at least
    `min_owners` owners hold is a copied example; of the others, those that look generated are live
    (n_live), the rest placeholders.  Null texts have no spans; null owners count as none.
    """
    found = materialize(
        docs.select(F.col("doc_id").cast("long"), "text", F.col("repository").cast("string"), F.col("owner").cast("string")).mapInArrow(scan, SCHEMA), "secret-spans")
    values = found.select("doc_id", "repository", "owner", F.explode("spans").alias("s")).select("doc_id", "repository", "owner", "s.value_hash", "s.random").distinct()
    spread = values.groupBy("value_hash").agg(F.count_distinct("owner").alias("n_owners"), F.count_distinct("repository").alias("n_repositories"))
    judged = values.select("doc_id", "value_hash", "random").distinct().join(spread, "value_hash")
    copied = F.col("n_owners") >= min_owners
    per_doc = judged.groupBy(F.col("doc_id").alias("__id")).agg(
        F.count_if(copied).alias("n_copied"), F.count_if(~copied & F.col("random")).alias("n_live"), F.max("n_repositories").alias("most_repositories"))
    zero = F.lit(0).cast("long")
    return found.join(per_doc, F.col("doc_id") == F.col("__id"), "left").select(
        "doc_id", "spans", *[F.coalesce(c, zero).alias(c) for c in ("n_copied", "n_live", "most_repositories")])


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, where all its secrets lie, and how many look live.

    Each document counts as a repository and its source as the owner.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", "text", F.col("doc_id").alias("repository"), F.col("source").alias("owner"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secret_spans(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < N_BASE)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), "n_copied", "n_live")
