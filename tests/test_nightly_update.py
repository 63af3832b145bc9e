"""The nightly update publishes whole versions only; site histories merge in any order; reports copy the tariff of their time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from solarledger.operators.metering import site_energy_history
from solarledger.operators.tariffs import tariff_version_at
from tests.conftest import frame


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def lines(report: int, kwh: str) -> list[tuple]:
    return [(report, i, "site", "2023-06-01T10:00:00+03:00", t, kwh, "10") for i, t in enumerate(("P+", "P-", "Q+", "Q-"))]


# One invented night: report 2 is deleted, the owner of 3 leaves, 4 is refused for its number.
NIGHT = {
    "meter_reports": [(i, 10 + i, at(i), f"u/{i}.csv", None) for i in (1, 2, 3, 4)],
    "meter_lines": [*lines(1, "5"), *lines(2, "7"), *lines(3, "9"), *lines(4, "1,5")],
    "generation_entries": [(i, i, dt.date(2023, 6, 1), str(i), 1, at(5)) for i in (1, 2, 3)] + [(9, 1, dt.date(2023, 7, 1), "5", 1, at(5))],
    "tariff_edits": [(i, i, 1, 1.0, 1.0, 10, 0.2, 0.1, 5.0, at(6)) for i in (1, 2)] + [(7, 3, 1, None, 1.0, 10, 0.2, 0.1, 5.0, at(6))],
    "default_tariffs": [(1, dt.date(2023, 1, 1), 0.1, 2.0, 30, 0.2, 0.0, 0.0, 0.1, 5.0)],
    "tariff_changes": [(1, 1, "delete", 1, None, None, None, None, None, None, None, None, None),
                       (2, 2, "delete", 8, None, None, None, None, None, None, None, None, None)],
    "price_files": [("p.csv", at(1), 1, "2023-06-01 10:00:00", "100")],
    "report_deletions": [(2, at(7)), (2, at(8)), (77, at(8))],
    "owner_closures": [(13, at(7))],
}


def test_site_history_takes_the_latest_quantity_whatever_the_order(spark):
    reports = [(1, 1, at(1), "a", None), (2, 1, at(2), "b", None), (3, 1, at(2), "c", None)]
    hour, autumn = "2023-06-01T10:00:00+03:00", "2023-10-29T03:00:00"
    rows = [
        (1, 5, "s", hour, "P+", "1.5", "1"), (2, 1, "s", "2023-06-01T07:00Z", "P+", " 2.50", "1"), (2, 2, "s", hour, "P+", "2.5", "1"),
        (3, 9, "s", hour, "P+", " ", "1"), (1, 1, "s", hour, "P-", None, "1"), (3, 2, "s", hour, "Q+", "4", "1"), (3, 2, "s", hour, "Q+", "6", "1"),
        (1, 1, "s", autumn + "+03:00", "P+", "1", "1"), (1, 2, "s", autumn + "+02:00", "P+", "2", "1"),
        (1, 3, " ", hour, "P+", "1", "1"), (1, 3, None, hour, "P+", "1", "1"), (1, 3, "s", hour, "p+", "1", "1"), (9, 3, "s", hour, "P+", "8", "1"),
    ]
    june = dt.datetime(2023, 6, 1, 7)
    expected = {("s", june, "P+"): (2.5, 2, 2), ("s", june, "P-"): (None, 1, 0), ("s", june, "Q+"): (6.0, 3, 2),
                ("s", dt.datetime(2023, 10, 29, 0), "P+"): (1.0, 1, 1), ("s", dt.datetime(2023, 10, 29, 1), "P+"): (2.0, 1, 1)}
    draw = random.Random(2)
    for _ in range(3):
        mixed = rows + rows[:4]
        draw.shuffle(mixed)
        history = site_energy_history(frame(spark, "meter_lines", mixed).repartition(5), frame(spark, "meter_reports", reports), 3)
        got = history.selectExpr("object_no", "date_format(hour_start, 'yyyy-MM-dd HH:mm') t", "energy_type", "double(kwh)", "report_id", "distinct_values")
        assert {(r[0], dt.datetime.fromisoformat(r[1]), r[2]): tuple(r)[3:] for r in got.collect()} == expected


def test_reports_copy_the_tariff_that_stood_at_their_upload(spark):
    terms = (0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0)
    versions = [(1, 1, None, *terms, at(2), None), (2, 2, dt.date(2023, 1, 1), *terms, at(4), at(8)), (3, 3, dt.date(2023, 1, 1), *terms, at(6), at(7)),
                (4, 2, dt.date(2022, 1, 1), *terms, at(8), None), (5, 4, dt.date(2030, 1, 1), *terms, at(9), at(9))]
    expected = {1: None, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 2, 8: 4, 9: 4, 30: 4}
    reports = frame(spark, "meter_reports", [(day, 1, at(day), "p", None) for day in expected])
    history = frame(spark, "tariff_history", versions)
    assert dict(map(tuple, tariff_version_at(reports, history, 5).collect())) == expected
    assert dict(map(tuple, tariff_version_at(reports, history.limit(0), 0).collect())) == dict.fromkeys(expected)
