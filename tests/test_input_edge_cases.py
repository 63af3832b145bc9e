"""Hand-made odd inputs: character references, stamps, undated tariffs, lines without an object number."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from solarledger.functions import joins
from solarledger.functions.text import decode_html_text
from solarledger.functions.timeparse import iso_date, meter_wall_clock
from solarledger.operators.metering import parse_lines, report_line_anomalies
from solarledger.operators.tariffs import assign_default_tariff
from tests.conftest import frame


def test_all_character_references_are_decoded(spark):
    cells = {
        "<b>1</b>&#xA0;": "1", "&#32;2": "2", "&#x2D;3": "-3", "&#53;": "5", "&ensp;6": "6", "&nbsp;7&NBSP;": "7 &NBSP;".replace(" ", ""),
        "a&amp;nbsp;b": "a&nbsp;b", "&#x1F600;": "\U0001f600", "&#xD800;": "&#xD800;", "x & y": "x & y", "&eacute;": "é", "": "", "&#12ab;": "&#12ab;",
    }
    rows = spark.createDataFrame([(c, w) for c, w in cells.items()], "cell string, want string")
    got = rows.select("cell", "want", decode_html_text(F.col("cell")).alias("got")).collect()
    assert {r.cell: r.got for r in got} == {r.cell: r.want for r in got}


@pytest.mark.parametrize(("text", "good"), [
    ("2023-01-05T10:00:00+02:00", True), ("2023-01-05T10:00Z", True), ("2023-01-05T10:00:00+02:00\n", False),
    ("2023-01-05T10:00:00+99:99", False), ("2023-01-05T10:00:00", False),
])
def test_meter_stamps_end_in_a_real_offset(spark, text, good):
    stamp = spark.createDataFrame([(text,)], "t string").select(meter_wall_clock(F.col("t"), "Europe/Vilnius").isNotNull()).first()[0]
    assert stamp is good


@pytest.mark.parametrize(("text", "hour"), [
    ("2023-03-26T00:30:00Z", datetime(2023, 3, 26, 2, 30)), ("2023-03-26T01:00Z", datetime(2023, 3, 26, 4)),
    ("2023-10-29T03:00:00+03:00", datetime(2023, 10, 29, 3)), ("2023-10-29T03:00+02:00", datetime(2023, 10, 29, 3)),
    ("2022-12-31T12:59:59-09:30", datetime(2023, 1, 1, 0, 29, 59)), ("2023-02-29T10:00:00Z", None),
    ("2023-01-05T24:00:00Z", None), ("2023-01-05T10:00:60Z", None), ("2023-01-05T10:60Z", None),
])
def test_meter_stamps_become_local_hours_in_any_session_time_zone(spark, text, hour):
    stamps = spark.createDataFrame([(text,)], "t string").select(meter_wall_clock(F.col("t"), "Europe/Vilnius"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert stamps.first()[0] == hour
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dates_with_a_line_break_are_refused(spark):
    rows = spark.createDataFrame([("2023-01-05",), ("2023-01-05\n",)], "t string").select(iso_date(F.col("t"))).collect()
    assert [r[0] for r in rows] == [date(2023, 1, 5), None]


def rows_of(spark, table, **values):
    """One row of `table` with the given values and NULL elsewhere."""
    names = frame(spark, table, []).columns
    return tuple(values.get(name) for name in names)


def test_an_undated_tariff_stays_undated(spark):
    tariffs = frame(spark, "default_tariffs", [rows_of(spark, "default_tariffs", tariff_id=1, price_percent=5)])
    accepted = spark.createDataFrame([(1,)], "report_id long")
    now = F.lit(datetime(2024, 1, 1)).cast("timestamp")
    row = assign_default_tariff(accepted, tariffs, now).first()
    assert (row.tariff_date, row.price_percent) == (None, 5)


def test_permitted_power_is_truncated(spark):
    line = rows_of(spark, "meter_lines", report_id=1, line_no=1, ts_text="2023-01-05T10:00:00Z", energy_type="P+", kwh_text="1", power_text="9.9999999")
    assert parse_lines(frame(spark, "meter_lines", [line]), "Europe/Vilnius").first().power_kw == 9


@pytest.mark.parametrize("object_no", [None, "A"])
def test_late_lines_count_with_and_without_an_object_number(spark, object_no):
    hours = [3, 1, 4, 2]  # the second and the fourth line are older than a line before them
    lines = [
        rows_of(spark, "meter_lines", report_id=1, line_no=4 * k + i + 1, object_no=object_no, energy_type=kind, kwh_text="1", power_text="9",
                ts_text=f"2023-01-0{k + 1}T0{hour}:00:00Z")
        for k, kind in enumerate(["P+", "P-", "Q+", "Q-"]) for i, hour in enumerate(hours)]
    reports = frame(spark, "meter_reports", [rows_of(spark, "meter_reports", report_id=1)])
    row = report_line_anomalies(frame(spark, "meter_lines", lines), reports).first()
    assert (row.lines, row.late_lines) == (16, 8)


def test_line_anomalies_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 1)
    lines = [rows_of(spark, "meter_lines", report_id=1, line_no=n, object_no="A", energy_type=kind, kwh_text=kwh, power_text="9", ts_text=ts)
             for n, ts in enumerate(["2023-01-01T05:00:00Z", "2023-01-01T03:00:00Z", "2023-01-01T03:00Z"])
             for kind, kwh in (("P+", "1"), ("P-", " "), ("Q+", "1"), ("Q-", "1"), ("Q-", "1"))]
    reports = frame(spark, "meter_reports", [rows_of(spark, "meter_reports", report_id=1)])
    result = report_line_anomalies(frame(spark, "meter_lines", lines), reports)
    assert result._jdf.queryExecution().executedPlan().toString().count(", 15), REPARTITION_BY_NUM") == 2
    assert result.first()[:] == (1, 15, 3, 3, 5, 10, 0)
