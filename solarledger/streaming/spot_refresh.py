"""Streaming spot refresh: the hourly price store kept current as price files arrive.

Each micro-batch of price-file lines is loaded into the store as one run keyed
by the batch id: only hours the store lacks are added, and each new file is
logged with its line counts and the hours it priced first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarledger.plans.spot_store import load_log, load_price_batch, stored_series
from solarledger.streaming.common import batch_key, run_until_caught_up, start_foreach, stream_table
from solarledger.tables import INPUT_SCHEMAS


def start_spot_stream(spark: SparkSession, files_path: str, store_dir: str,
                      max_files_per_trigger: int | None = None):
    files = stream_table(spark, files_path, INPUT_SCHEMAS["price_files"], max_files_per_trigger)

    def load(df: DataFrame, batch_id: int) -> None:
        load_price_batch(spark, df, store_dir, batch_key(batch_id))

    return start_foreach(files, load, f"{store_dir}/checkpoints/files")


def run_spot_refresh(spark: SparkSession, base_dir: str, work_dir: str,
                     max_files_per_trigger: int | None = None, files_path: str | None = None) -> DataFrame:
    """Load all price files available now and return the stored series (ts, price, file_path)."""
    run_until_caught_up([start_spot_stream(spark, files_path or f"{base_dir}/price_files.parquet", work_dir,
                                           max_files_per_trigger)])
    return stored_series(spark, work_dir)


def spot_log(spark: SparkSession, work_dir: str) -> DataFrame:
    return load_log(spark, work_dir)
