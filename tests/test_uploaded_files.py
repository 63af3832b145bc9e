"""Uploaded report files: quoted fields, columns by header, every reason to refuse a file, and resuming a stopped ingest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from solarledger.sources.meter_csv import field_value, is_unclosed, split_fields
from solarledger.sources.text_lines import numbered_lines
from tests.conftest import write_tables

HEADER = "Data, valanda;Energijos tipas;Kiekis, kWh;Leistinoji galia, kW"
UP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def hour(kwh="1.5", power="10", stamp="2023-06-01T10:00:00+03:00", types=("P+", "P-", "Q+", "Q-")):
    return [f"{stamp};{t};{kwh};{power}" for t in types]


# Invented files, some damaged on purpose: lines, then the expected reason, readings and total import.
FILES = {
    1: ([HEADER, *hour(), *hour()], None, 8, 3),
    2: (["", "  ", '﻿"Pastabos";"Kiekis, kWh";"Data, valanda";"Leistinoji galia, kW";"Energijos tipas";"Kiekis, kWh"',
         *[f'"a; ""b"" {t}";"2.5";2023-06-01T10:00:00Z;9.9;"{t}";7' for t in ("P+", "P-", "Q+", "Q-")], "\t"], None, 4, 2),
    3: ([], "empty", 0, 0),
    4: ([HEADER, " "], "empty", 0, 0),
    5: (["Data, valanda;Energijos tipas"], "empty", 0, 0),
    6: (["Data, valanda;Energijos tipas;Leistinoji galia, kW", "x;y;z;too;many"], "missing_column", 0, 0),
    7: ([HEADER.lower(), *hour()], "missing_column", 0, 0),
    8: ([HEADER, *hour(), "2023-06-01T10:00:00Z;P+;1;10;"], "bad_line", 0, 0),
    9: ([HEADER, *hour(), '2023-06-01T10:00:00Z;P+;1;"10'], "bad_line", 0, 0),
    10: ([HEADER, *hour(stamp="soon")], "bad_timestamp", 0, 0),
    11: ([HEADER, *hour(kwh="0,75")], "bad_number", 0, 0),
    12: ([HEADER, *hour(), "2023-06-01T11:00:00Z;P+;1"], "bad_number", 0, 0),
    13: ([HEADER, *hour(types=("P+", "P-", "Q+"))], "missing_energy_type", 0, 0),
}


def upload(spark, folder):
    lines = [(i, n, text) for i, (texts, *_) in FILES.items() for n, text in enumerate(texts, 1)]
    return write_tables(spark, folder, {
        "report_files": [(i, None, UP, f"uploads/{i}.csv", None) for i in FILES],
        "report_file_lines": [*lines, (99, 1, HEADER), (99, 2, hour()[0])],
    })


def stored(spark, folder):
    return {name: sorted(map(str, spark.read.parquet(f"{folder}/{name}/attempt=*").collect()))
            for name in ("status", "quarantine", "readings", "monthly", "report_tariffs", "reports")}


@pytest.mark.parametrize("line, fields, unclosed", [
    ("", [""], False), (";", ["", ""], False), ("a;;b;", ["a", "", "b", ""], False), ('"a;b";c', ["a;b", "c"], False),
    ('"";""""', ["", '"'], False), ('"a ""b"";";"c"', ['a "b";', "c"], False), ('5" pipe;x', ['5" pipe', "x"], False),
    ('x;"open;y', ["x", '"open', "y"], True), ('"', ['"'], True), ('"a""', ['"a""'], True), ('"' + "z;" * 20_000 + '"', ["z;" * 20_000], False),
])
def test_fields_of_a_line(spark, line, fields, unclosed):
    split = spark.createDataFrame([(line,)], "text string").select(split_fields(F.col("text")).alias("f"))
    got = split.select(F.transform("f", field_value).alias("values"), F.exists("f", is_unclosed).alias("unclosed")).first()
    assert (got["values"], got.unclosed) == (fields, unclosed)


def test_lines_are_numbered_across_splits_without_moving_them(spark, tmp_path):
    texts = [f"{i} {'x' * (i % 40)}" for i in range(30_000)]
    (tmp_path / "long.csv").write_text("\n".join(texts))
    (tmp_path / "short.csv").write_text("only")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = numbered_lines(spark, str(tmp_path))
        rows = lines.collect()
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.line_no, r.value) for r in rows if r.file_path.endswith("long.csv")) == list(enumerate(texts, 1))
    final = plan.split("== Initial Plan ==")[0]
    before_broadcast = final.split("BroadcastQueryStage")[0]
    assert "Exchange" not in before_broadcast and "Sort" not in before_broadcast
