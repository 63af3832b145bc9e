"""Shared fixtures: one local Spark session, the test-data folder and row builders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from solarledger.tables import INPUT_SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("solarledger-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="solarledger-checkpoints-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return DATA_ROOT


def sf_dir(name: str) -> str:
    return str(Path(DATA_ROOT) / name)


def frame(spark, table: str, rows: list[tuple]):
    """A DataFrame of `rows` with the input schema of `table`."""
    return spark.createDataFrame(rows, INPUT_SCHEMAS[table])


def write_tables(spark, folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write small input tables as `<folder>/<name>.parquet`; tables not given are written empty."""
    for name in INPUT_SCHEMAS:
        rows = tables.get(name, [])
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)
