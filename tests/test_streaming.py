"""Streams fed in pieces, stopped and resumed, end with exactly the batch results."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from solarledger import jobs
from solarledger.sources.storage import current_parts, merge_parts, read_parts, write_part
from solarledger.streaming.net_billing import run_net_billing
from solarledger.streaming.spot_refresh import run_spot_refresh, spot_log
from solarledger.tables import INPUT_SCHEMAS
from tests.compare import normalized
from tests.conftest import sf_dir

BASE = sf_dir("odd")


def split_table(spark, name: str, folder: Path, pieces: int, key: str | None = None) -> list[Path]:
    """Write `name` as `pieces` Parquet files (by hash of `key`, or at random) into their own folders."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{BASE}/{name}.parquet")
    bucket = F.pmod(F.hash(F.col(key)), F.lit(pieces)) if key else F.floor(F.rand(7) * pieces)
    staged = df.withColumn("__piece", bucket)
    out = []
    for i in range(pieces):
        path = folder / f"{name}-{i}"
        staged.where(F.col("__piece") == i).drop("__piece").coalesce(1).write.parquet(str(path))
        out.append(path)
    return out


def feed(parts: list[Path], source: Path) -> None:
    """Make the given parts visible to a stream reading `source` (one file each)."""
    source.mkdir(exist_ok=True)
    for p in parts:
        for f in p.glob("*.parquet"):
            f.rename(source / f"{p.name}-{f.name}")


def same(a, b) -> bool:
    return normalized(a.collect()) == normalized(b.collect())


def test_spot_refresh_in_load_order_with_restart(spark, tmp_path):
    files = spark.read.schema(INPUT_SCHEMAS["price_files"]).parquet(f"{BASE}/price_files.parquet")
    ordered = [r.file_path for r in files.groupBy("file_path").agg(F.min("loaded_at").alias("t"))
               .orderBy("t", "file_path").collect()]
    src, work = tmp_path / "files", tmp_path / "work"
    src.mkdir()
    for i, path in enumerate(ordered):
        files.where(F.col("file_path") == path).coalesce(1).write.parquet(str(tmp_path / f"f{i:03d}"))
    half = len(ordered) // 2
    for i in range(len(ordered)):
        feed([tmp_path / f"f{i:03d}"], src)
        if i == half:
            run_spot_refresh(spark, BASE, str(work), max_files_per_trigger=1, files_path=str(src))
    result = run_spot_refresh(spark, BASE, str(work), max_files_per_trigger=1, files_path=str(src))
    assert same(result, jobs.refresh_spot_prices(spark, BASE))
    assert same(spot_log(spark, str(work)), jobs.spot_load_summary(spark, BASE))


@pytest.mark.parametrize("prices_first", [True, False])
def test_net_billing_revalues_late_prices(spark, tmp_path, prices_first):
    lines = split_table(spark, "meter_lines", tmp_path, 3)
    reports = split_table(spark, "meter_reports", tmp_path, 2)
    prices = split_table(spark, "price_files", tmp_path, 2, key="file_path")
    src = {n: tmp_path / n for n in ("meter_lines", "meter_reports", "price_files")}
    paths = {n: str(p) for n, p in src.items()}
    work = tmp_path / "work"
    for p in src.values():
        p.mkdir()
    first = prices if prices_first else lines[:2] + reports[:1]
    rest = lines + reports if prices_first else [lines[2]] + reports[1:] + prices
    for part in first:
        feed([part], src[_table_of(part)])
    run_net_billing(spark, BASE, str(work), max_files_per_trigger=1, paths=paths)
    for part in rest:
        if not any(part.glob("*.parquet")):
            continue
        feed([part], src[_table_of(part)])
    result = run_net_billing(spark, BASE, str(work), max_files_per_trigger=1, paths=paths)
    assert same(result, jobs.net_billing(spark, BASE))


def test_net_billing_ignores_how_price_lines_arrive(spark, tmp_path):
    """Files loaded later arrive first, and the lines of each file are split over two batches."""
    prices = spark.read.schema(INPUT_SCHEMAS["price_files"]).parquet(f"{BASE}/price_files.parquet")
    middle = prices.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    late, odd = F.col("loaded_at") > middle, F.coalesce(F.col("line_no") % 2 == 1, F.lit(False))
    src = tmp_path / "prices"
    src.mkdir()
    paths = {n: f"{BASE}/{n}.parquet" for n in ("meter_lines", "meter_reports")} | {"price_files": str(src)}
    for i, chosen in enumerate((late & odd, ~(late & odd))):
        part = tmp_path / f"piece-{i}"
        prices.where(F.coalesce(chosen, F.lit(i == 1))).coalesce(1).write.parquet(str(part))
        feed([part], src)
        result = run_net_billing(spark, None, str(tmp_path / "work"), paths=paths)
    assert same(result, jobs.net_billing(spark, BASE))


def _table_of(part: Path) -> str:
    return part.name.rsplit("-", 1)[0]


def test_merged_part_replaces_its_parts_at_once(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "k INT, n BIGINT"
    for i in range(5):
        write_part(spark, spark.createDataFrame([(1, i), (i, 1)], schema), table, f"{i}")

    def total(parts):
        return parts.groupBy("k").agg(F.sum("n").alias("n"))

    def content():
        return {r.k: r.n for r in total(read_parts(spark, table, schema)).collect()}

    before = content()

    def fails(parts):
        return parts.select("k", F.raise_error(F.lit("stopped midway")).alias("n"))

    with pytest.raises(Exception, match="stopped midway"):
        merge_parts(spark, table, schema, "0", "1", fails)
    assert content() == before and len(current_parts(spark, table)) == 5
    for first, last, left in (("0", "1", 4), ("2", "3", 3), ("0", "3", 2), ("0", "3", 2)):
        merge_parts(spark, table, schema, first, last, total)
        assert content() == before and len(current_parts(spark, table)) == left
    assert read_parts(spark, table, schema).count() == 6
