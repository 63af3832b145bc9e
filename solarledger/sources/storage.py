"""Stored tables: Parquet folders under a shared working folder, written once and committed.

Every write goes to a new attempt folder (``<table>/attempt=<id>``, or
``<table>/batch=<key>/attempt=<id>`` for tables kept in parts) and is then
recorded in the table's append-only commit log ``<table>/_commits``.  Readers
see only the first committed attempt of each table or part.  Nothing is ever
deleted or overwritten: an attempt cut short by a failure is simply never
committed, so a rerun or a resumed run stores no row twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "key STRING, attempt STRING, committed_at TIMESTAMP"
# Buckets of tables that are changed by key: a change to one key rewrites about this share of the table.
BUCKETS = 1024
# Stands between the first and the last key in the key of a merged part.
MERGED = ".."


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by spark.checkpoint.dir."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared working folder."""
    return f"{shared_dir(spark)}/solarledger/{job}-{uuid.uuid4().hex[:12]}"


def _commits(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{table}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def commit_attempt(spark: SparkSession, table: str, key: str, attempt: str) -> None:
    (spark.createDataFrame([(key, attempt)], "key STRING, attempt STRING")
     .withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{table}/_commits"))


def committed_folder(spark: SparkSession, table: str, key: str | None = None) -> str | None:
    """Folder of the first committed attempt of `table` (or of its part `key`), or None."""
    row = (_commits(spark, table).where(F.col("key") == F.lit(key or ""))
           .orderBy("committed_at", "attempt").first())
    if row is None:
        return None
    if key is None:
        return f"{table}/attempt={row.attempt}"
    return f"{table}/batch={key}/attempt={row.attempt}"


def write_once(spark: SparkSession, df: DataFrame, table: str, schema: str,
               partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> DataFrame:
    """Store `df` as `table` unless it is already committed; return the stored table."""
    folder = committed_folder(spark, table)
    if folder is None:
        attempt = uuid.uuid4().hex[:12]
        folder = f"{table}/attempt={attempt}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        commit_attempt(spark, table, "", attempt)
    return spark.read.schema(schema).parquet(folder)


def read_stored(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The committed version of a table written by write_once."""
    folder = committed_folder(spark, table)
    if folder is None:
        raise FileNotFoundError(f"no committed table at {table}")
    return spark.read.schema(schema).parquet(folder)


def publish_version(spark: SparkSession, store: str, version: str) -> None:
    """Show readers the tables of `version` from now on: one record, so all of them at once.  Repeats do nothing."""
    log = _commits(spark, store)
    if log.where(F.col("key") == version).isEmpty():
        commit_attempt(spark, store, version, version)


def read_published(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """`table` as of the version published last (see publish_version)."""
    last = _commits(spark, store).orderBy(F.col("committed_at").desc()).first()
    if last is None:
        raise FileNotFoundError(f"nothing published at {store}")
    return read_stored(spark, f"{store}/version={last.key}/{table}", schema)


def write_part(spark: SparkSession, df: DataFrame, table: str, key: str,
               partition_by: list[str] | None = None) -> str:
    """Store `df` as part `key` of `table` unless that part is already committed; return its folder."""
    folder = committed_folder(spark, table, key)
    if folder is None:
        attempt = uuid.uuid4().hex[:12]
        folder = f"{table}/batch={key}/attempt={attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        commit_attempt(spark, table, key, attempt)
    return folder


def current_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Key and attempt of the committed parts that make up `table`, leaving out those merged into a larger one."""
    first: dict[str, str] = {}
    for row in _commits(spark, table).orderBy("committed_at", "attempt").collect():  # one short row per part
        first.setdefault(row.key, row.attempt)
    spans = [(key.split(MERGED)[0], key.split(MERGED)[-1], key) for key in first]
    spans.sort(key=lambda span: span[1], reverse=True)
    spans.sort(key=lambda span: span[0])  # a merged part now stands before all that it holds
    current, covered = {}, ""
    for _, last, key in spans:
        if last > covered:
            current[key], covered = first[key], last
    return current


def read_parts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All current parts of `table`, with their key as column `batch`; empty when none exist.

    Only the folders of these parts are listed and read.
    """
    full = f"{schema}, batch STRING"
    folders = [f"{table}/batch={key}/attempt={attempt}" for key, attempt in current_parts(spark, table).items()]
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(f"{full}, attempt STRING").option("basePath", table).parquet(*folders).drop("attempt")


def merge_parts(spark: SparkSession, table: str, schema: str, first: str, last: str,
                combine: Callable[[DataFrame], DataFrame], partition_by: list[str] | None = None) -> None:
    """Replace the parts with keys from `first` to `last` by one part that holds `combine` of their rows.

    One record in the commit log makes the change, so readers see either the old parts or the new one.  The old
    files stay for DataFrames that still read them.  Ranges merged later must hold earlier ones whole.
    """
    rows = read_parts(spark, table, schema).where(F.col("batch").between(first, last))
    merged = combine(rows).select(*[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)])
    write_part(spark, merged.hint("rebalance", *(partition_by or [])), table, f"{first}{MERGED}{last}", partition_by)


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def replace_buckets(df: DataFrame, table: str, key: str, buckets: Collection[int] = range(BUCKETS)) -> None:
    """Make `df` the whole content of `buckets` of the table, which is split by the hash of `key`.

    The other buckets keep their files.  The new files are named in the commit log at once, so a reader sees
    all of the change or nothing of it.  A bucket with a very frequent key is written by several tasks.
    """
    spark, attempt = df.sparkSession, uuid.uuid4().hex[:12]
    df.withColumn("bucket", bucket_of(key)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{table}/attempt={attempt}")
    (spark.createDataFrame([(str(b), attempt) for b in buckets], "key STRING, attempt STRING").coalesce(1)
     .withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{table}/_commits"))


def read_buckets(spark: SparkSession, table: str, schema: str, buckets: Collection[int] = range(BUCKETS)) -> DataFrame:
    """The current content of `buckets` of a table written by replace_buckets; other files aren't read."""
    latest = _commits(spark, table).groupBy("key").agg(F.max_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
    places: dict[str, list[int]] = {}
    for row in latest.collect():  # one row per bucket
        if int(row.key) in buckets:
            places.setdefault(row.attempt, []).append(int(row.key))
    current = reduce(or_, ((F.col("attempt") == a) & F.col("bucket").isin(b) for a, b in places.items()), F.lit(False))
    return spark.read.schema(f"{schema}, attempt STRING, bucket INT").parquet(table).where(current).drop("attempt", "bucket")


def has_buckets(spark: SparkSession, table: str) -> bool:
    return not _commits(spark, table).isEmpty()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Write `df` as a new Parquet table at `path`, which must not exist yet."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under a fresh folder of the shared working folder and read it back.

    Used for intermediates that several later steps read: they are computed once,
    survive the loss of executors, and cut the lineage of what follows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
