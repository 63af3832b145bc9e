"""File sources and sinks: meter CSV files, price CSV round trips and line numbering."""

from __future__ import annotations

import datetime as dt
from solarledger.operators import metering
from solarledger.sources.meter_csv import read_meter_csv
from solarledger.sources.text_lines import numbered_lines
from tests.conftest import frame

# An invented two-hour meter report.
REPORT = """Leistinoji galia, kW;Data, valanda;Energijos tipas;Kiekis, kWh
10;2023-09-30T23:00:00+03:00;P+;2.5
10;2023-09-30T23:00:00+03:00;P-;0
10;2023-09-30T23:00:00+03:00;Q+;0.5
10;2023-09-30T23:00:00+03:00;Q-;1.5
10;2023-09-30T21:00:00+00:00;P+;1.5
10;2023-09-30T21:00:00+00:00;P-;0
10;2023-09-30T21:00:00+00:00;Q+;0
10;2023-09-30T21:00:00+00:00;Q-;0
"""


def reorder(text: str) -> str:
    """The same report with columns reordered, an extra column and a byte-order mark."""
    out = []
    for i, line in enumerate(text.strip().splitlines()):
        power, stamp, etype, kwh = line.split(";")
        extra = "Objekto numeris" if i == 0 else "4000000001"
        out.append(";".join([kwh, extra, etype, stamp, power]))
    return "﻿" + "\n".join(out) + "\n"


def test_meter_files_resolve_each_header(spark, tmp_path):
    root = tmp_path / "uploads"
    (root / "2024" / "01").mkdir(parents=True)
    (root / "2024" / "01" / "a b.csv").write_text(REPORT, encoding="utf-8")
    (root / "2024" / "01" / "ąč.csv").write_text(reorder(REPORT), encoding="utf-8")
    (root / "2024" / "01" / "empty.csv").write_text("", encoding="utf-8")
    up = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    reports = frame(spark, "meter_reports", [(1, 1, up, "2024/01/a b.csv", "a"), (2, 1, up, "2024/01/ąč.csv", "b"),
                                             (3, 1, up, "2024/01/empty.csv", "c")])
    lines = read_meter_csv(spark, reports, str(root))
    got = {(r.report_id, r.line_no, r.ts_text, r.energy_type, r.kwh_text, r.power_text) for r in lines.collect()}
    assert len(got) == 16
    assert {g[1:] for g in got if g[0] == 1} == {g[1:] for g in got if g[0] == 2}
    stats = metering.month_stats(lines)
    status = {r.report_id: r.reason for r in metering.report_status(reports, stats).collect()}
    assert status == {1: None, 2: None, 3: "empty"}


def test_numbered_lines_count_from_one_per_file(spark, tmp_path):
    (tmp_path / "x.txt").write_text("".join(f"line {i}\n" for i in range(1, 2001)))
    (tmp_path / "y.txt").write_text("a\nb\n")
    rows = numbered_lines(spark, str(tmp_path)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path.rsplit("/", 1)[-1], []).append((r.line_no, r.value))
    assert sorted(by_file["x.txt"]) == [(i, f"line {i}") for i in range(1, 2001)]
    assert sorted(by_file["y.txt"]) == [(1, "a"), (2, "b")]
