"""Writes web captures as WARC archives and assembles their transactions when reading them back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.functions.joins import broadcast_within
from solarledger.llm.common import read
from solarledger.sources.storage import materialize, new_run_dir

LINE = "\r\n"
RECORD_END = "\r\n\r\n"
MIN_REVISIT_BYTES = 1000
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
    "content_type string, http_header string, payload binary, payload_bytes long, payload_digest string")


def record_text(headers: dict[str, Column | str], block: Column) -> Column:
    """A WARC record up to its end mark: version, headers with a value, blank line and block."""
    lines = [F.lit("WARC/1.1")]
    for name, value in (headers | {"Content-Length": F.octet_length(block).cast("string")}).items():
        lines.append(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value))
    return F.concat(F.concat_ws(LINE, *lines), F.lit(RECORD_END), block)


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write each capture (capture_id, url, payload) as request, response or revisit, and metadata record.

    Of captures with equal payloads of at least MIN_REVISIT_BYTES, that with the greatest capture_id holds the
    payload; the others are revisit records that refer to it.  Each record is one line of Spark's text
    writer, whose line end is the record end.  Archives are compressed whole, so each is later read by
    one task in order; there is one archive per task.  Null payloads are empty; a null url has no target.
    """
    sized = captures.select("capture_id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    digested = sized.withColumn("digest", F.sha1(F.col("payload").cast("binary"))).withColumn("bytes", F.octet_length("payload"))
    # Stored first, so that payloads meet it without a shuffle or, beyond a million digests, in a join that can be split at a frequent one.
    held = materialize(
        digested.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("__digest"))
        .agg(F.max("capture_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    joined = digested.join(broadcast_within(held, held.count(), limit=1_000_000), F.col("digest") == F.col("__digest"), "left")
    name = lambda kind, of="capture_id": F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(of).cast("string"), F.lit("none")), F.lit(f":{kind}>"))
    revisit = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("capture_id"))
    target = {"WARC-Target-URI": F.regexp_replace("url", r"[\r\n]", "")}
    common = target | {"WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("bytes"), F.lit(RECORD_END))
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    answer = {"WARC-Record-ID": name("response"), "Content-Type": "application/http; msgtype=response"} | common | digest
    other = {"WARC-Concurrent-To": name("response")} | common
    request = F.concat(F.lit("GET "), F.coalesce(F.regexp_replace("url", r"\s", ""), F.lit("/")), F.lit(f" HTTP/1.1{RECORD_END}"))
    fields = F.concat(F.lit("payload-bytes: "), F.col("bytes"))
    records = F.array(
        record_text({"WARC-Type": "request", "WARC-Record-ID": name("request"), "Content-Type": "application/http; msgtype=request"} | other, request),
        F.when(revisit, record_text(
            {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
             "WARC-Refers-To": name("response", "holder")} | answer, http))
        .otherwise(record_text({"WARC-Type": "response"} | answer, F.concat(http, F.col("payload")))),
        record_text({"WARC-Type": "metadata", "WARC-Record-ID": name("metadata"), "Content-Type": "application/warc-fields"} | other, fields))
    joined.select(F.explode(records).alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def parse_record(header: bytes, block: bytes) -> dict:
    """One WARC record as a row; the payload of an HTTP block is what follows its own header."""
    fields: dict[str, list[str]] = {}
    for line in header.decode("utf-8", "replace").split(LINE)[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    first = lambda name: fields.get(name, [None])[0]
    http, mark, payload = block.partition(RECORD_END.encode()) if (first("content-type") or "").startswith("application/http") else (b"", b"", block)
    return {
        "record_id": first("warc-record-id"), "record_type": first("warc-type"), "target_uri": first("warc-target-uri"),
        "concurrent_to": fields.get("warc-concurrent-to", []), "refers_to": first("warc-refers-to"), "content_type": first("content-type"),
        "http_header": http.decode("utf-8", "replace"), "payload": payload, "payload_bytes": len(payload),
        "payload_digest": (first("warc-payload-digest") or "").removeprefix("sha1:") if first("warc-type") == "revisit" else hashlib.sha1(payload).hexdigest()}


def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of whole archives from their pieces between record ends, in order.

    A block may itself contain the record end, or even a whole record; the length in the record's
    header says how many pieces belong to it.  One record at a time is held.
    """
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()), ("content_type", pa.string()), ("http_header", pa.string()), ("payload", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    header, block, missing, archive = None, [], 0, None
    for batch in batches:
        rows, held = [], 0
        for piece, path in zip(batch.column("piece").to_pylist(), batch.column("path").to_pylist(), strict=True):
            if path != archive:
                header, archive = None, path
            if header is None:
                piece = piece.lstrip(b"\r\n")
                if not piece.startswith(b"WARC/"):
                    continue
                header, block = piece, []
                missing = next((int(x.split(b":")[1]) for x in piece.split(b"\r\n") if x.lower().startswith(b"content-length:")), 0)
                continue
            block.append(piece)
            missing -= len(piece)
            if missing >= len(RECORD_END):
                missing -= len(RECORD_END)
                continue
            # A block that ends in a line break is cut there, as the break runs into the record end.
            block[-1] += RECORD_END.encode()[:max(missing, 0)]
            rows.append(parse_record(header, RECORD_END.encode().join(block)))
            held += rows[-1]["payload_bytes"]
            header = None
            if held > 8_000_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzip-compressed archives in `folder`."""
    pieces = spark.read.option("lineSep", RECORD_END).text(folder)
    return pieces.select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("path")).mapInArrow(parse_archives, RECORD_SCHEMA)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: key, answer (the response or revisit record), request and metadata (a list).

    Records belong together when their concurrent-to identifiers name each other or the same record,
    also by way of one record between them.  Each nested record has all columns of `records`, so drop the
    payload first where it isn't needed.  A capture without a request has a null one; requests and
    metadata without an answer give no row.
    """
    stored = materialize(records, "archive-records")
    named = F.get("concurrent_to", F.lit(0))
    onward = stored.select(F.col("record_id").alias("__id"), named.alias("__onward")).where("__onward is not null").distinct()
    linked = stored.select(F.struct(*stored.columns).alias("r"), named.alias("__named")).join(onward, F.col("__named") == F.col("__id"), "left")
    own = F.col("r.record_id")
    key = F.when(F.col("__onward") == own, F.least(own, "__named")).otherwise(F.coalesce("__onward", "__named", own))
    of = lambda *kinds: F.when(F.col("r.record_type").isin(*kinds), F.col("r"))
    grouped = linked.groupBy(key.alias("key")).agg(
        F.collect_list(of("response", "revisit")).alias("answers"), F.collect_list(of("request")).alias("requests"), F.collect_list(of("metadata")).alias("metadata"))
    return grouped.select("key", F.explode("answers").alias("answer"), F.get("requests", F.lit(0)).alias("request"), "metadata")


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives every page and reads it back: per page its payload's size and digest, the record's type and what a revisit refers to."""
    pages = read(spark, base_dir, "pages").select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload"))
    folder = new_run_dir(spark, "web-archives")
    write_archives(pages, folder)
    captures = assemble_transactions(read_records(spark, folder).drop("payload"))
    number = lambda of: F.regexp_extract(of, r"^<urn:capture:(-?\d+):", 1).try_cast("long")
    declared = F.regexp_extract("answer.http_header", r"(?i)\r\nContent-Length: (\d+)", 1).cast("long")
    is_revisit = F.col("answer.record_type") == "revisit"
    return captures.select(
        number("answer.record_id").alias("page_id"), F.when(is_revisit, declared).otherwise(F.col("answer.payload_bytes")).alias("payload_bytes"),
        F.col("answer.payload_digest").alias("payload_digest"), F.col("answer.record_type").alias("record_type"),
        F.when(is_revisit, number("answer.refers_to")).alias("refers_to"), F.col("answer.target_uri").alias("url"), F.size("metadata").alias("n_metadata"))
