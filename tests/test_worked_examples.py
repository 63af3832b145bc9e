"""Worked examples: small invented reports, prices and tariffs with hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solarledger import jobs
from solarledger.functions.rounding import r2
from solarledger.operators import billing
from tests.conftest import write_tables

UTC = dt.timezone.utc
UPLOADED = dt.datetime(2024, 1, 5, 10, 0, tzinfo=UTC)

# Invented meter report across a month boundary and the autumn clock change:
# (timestamp text, P+, P-, Q+, Q-).
F1_HOURS = [
    ("2023-09-30T23:00:00+03:00", "2.5", "0", "0.5", "1.5"),
    ("2023-09-30T21:00:00+00:00", "1.5", "0", "0", "0"),
    ("2023-10-01T12:00:00+03:00", "0", "6", "0.25", "0"),
    ("2023-10-02T12:00:00+03:00", "0", "4.5", "0", "0"),
    ("2023-10-29T03:00:00+03:00", "1", "0", "0", "0"),
    ("2023-10-29T03:00:00+02:00", "1", "0", "0", "0"),
    ("2023-11-01T00:00:00+02:00", "4", "1", "0", "0"),
]
TYPES = ("P+", "P-", "Q+", "Q-")


def report_lines(report_id: int, hours=F1_HOURS, power: str = "10") -> list[tuple]:
    rows, n = [], 0
    for stamp, *values in hours:
        for etype, kwh in zip(TYPES, values):
            n += 1
            rows.append((report_id, n, "4000000001", stamp, etype, kwh, power))
    return rows


def catalogue(*ids, owner=1):
    return [(i, owner, UPLOADED + dt.timedelta(minutes=i), f"uploads/2024/01/report {i}.csv", f"Report {i}")
            for i in ids]


# Invented spot prices in EUR/MWh; one negative, none in November.
F2_PRICES = [
    ("2023-09-30 23:00:00", "100"),
    ("2023-10-01 00:00:00", "80"),
    ("2023-10-01 12:00:00", "-10"),
    ("2023-10-02 12:00:00", "120"),
    ("2023-10-29 03:00:00", "50"),
]


def price_rows(path: str, prices, loaded_at: dt.datetime):
    return [(path, loaded_at, i + 1, d, p) for i, (d, p) in enumerate(prices)]


@pytest.fixture(scope="module")
def f1_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("f1")
    return write_tables(spark, folder, {
        "meter_lines": report_lines(1),
        "meter_reports": catalogue(1),
        "price_files": price_rows("spot/f2.csv", F2_PRICES, dt.datetime(2024, 1, 1, tzinfo=UTC)),
        "default_tariffs": [(1, dt.date(2023, 1, 1), 0.06, 4.0, 33, 0.2, 0.2, 0.2, 0.05, 10.0)],
    })


def test_f1_wall_clock_and_monthly_totals(spark, f1_dir):
    readings = jobs.normalize_readings(spark, f1_dir).where(F.col("energy_type") == "P+").orderBy("line_no")
    stamps = [r.ts for r in readings.collect()]
    assert stamps == [
        dt.datetime(2023, 9, 30, 23), dt.datetime(2023, 10, 1, 0), dt.datetime(2023, 10, 1, 12),
        dt.datetime(2023, 10, 2, 12), dt.datetime(2023, 10, 29, 3), dt.datetime(2023, 10, 29, 3),
        dt.datetime(2023, 11, 1, 0),
    ]
    monthly = {r.month: (r.sum_p_plus, r.sum_p_minus, r.sum_q_plus, r.sum_q_minus, r.pv_generated)
               for r in jobs.monthly_energy(spark, f1_dir).collect()}
    assert monthly == {
        dt.date(2023, 9, 1): (2, 0, 0, 2, 0),
        dt.date(2023, 10, 1): (4, 10, 0, 0, 0),
        dt.date(2023, 11, 1): (4, 1, 0, 0, 0),
    }


def test_f2_net_billing(spark, f1_dir):
    rows = {r.month: r for r in jobs.net_billing(spark, f1_dir).collect()}
    assert (rows[dt.date(2023, 9, 1)].p_plus, rows[dt.date(2023, 9, 1)].p_minus) == (0.25, 0.0)
    assert (rows[dt.date(2023, 10, 1)].p_plus, rows[dt.date(2023, 10, 1)].p_minus) == (0.22, -0.48)
    nov = rows[dt.date(2023, 11, 1)]
    assert (nov.p_plus, nov.p_minus, nov.unpriced_rows) == (0.0, 0.0, 2)
    total = rows[None]
    assert (total.p_plus, total.p_minus, total.unpriced_rows) == (0.47, -0.48, 2)
    assert (total.total_balance, total.verdict) == (-0.01, "income")
    assert rows[dt.date(2023, 9, 1)].total_balance is None
    assert total.start_date == dt.datetime(2023, 9, 30, 23) and total.end_date == dt.datetime(2023, 10, 29, 3)


def test_f2_no_prices_gives_no_statement(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"meter_lines": report_lines(1), "meter_reports": catalogue(1)})
    assert jobs.net_billing(spark, folder).count() == 0


# (I, E, n, price_percent, plant_power, balances, best) with price_kwh 0.06, price_kw 4,
# supplier 0.20 and sell 0.05, except the last case where every term is 0.
F3_CASES = [
    (5000, 4000, 12, 33, 10.0, (440.00, 680.00, 464.00), 1),
    (5000, 4000, 12, 33, 0.0, (440.00, 200.00, 464.00), 2),
    (3000, 8000, 12, 33, 10.0, (-70.00, 230.00, -118.00), 3),
    (5000, 4000, 12, 30, 10.0, (440.00, 680.00, 440.00), 0),
    (100, 101, 3, 33, 10.0, (5.95, 119.95, 6.40), 1),
]


def test_f3_plan_balances(spark):
    rows = [(i, e, 0, n, 0.06, 4.0, pp, 0.2, 0.05, plant) for (i, e, n, pp, plant, _, _) in F3_CASES]
    rows.append((100, 0, 0, 3, 0.0, 0.0, 0, 0.0, 0.0, 0.0))
    df = spark.createDataFrame(
        [(k, *r) for k, r in enumerate(rows)],
        "report_id INT, total_p_plus BIGINT, total_p_minus BIGINT, total_pv_generated BIGINT, month_count BIGINT, "
        "price_kwh DOUBLE, price_kw DOUBLE, price_percent INT, supplier_price DOUBLE, sell_price DOUBLE, "
        "plant_power DOUBLE")
    out = {r.report_id: r for r in billing.with_plan_balances(df).collect()}
    for k, (_, _, _, _, _, balances, best) in enumerate(F3_CASES):
        r = out[k]
        assert (r.balance_first, r.balance_second, r.balance_third) == balances, k
        assert r.best_plan == best, k
    last = out[len(F3_CASES)]
    assert (last.balance_first, last.balance_second, last.balance_third, last.best_plan) == (0.0, 0.0, 0.0, 0)
    # 32.33 kWh kept is truncated to 32 before pricing in plan 3.
    assert out[4].unused_kwh_third == 0 and out[4].missing_kwh_third == 32


def test_f3_null_or_nan_term_gives_null_and_no_winner(spark):
    df = spark.createDataFrame(
        [(1, 5000, 4000, 0, 12, float("nan"), 4.0, 33, 0.2, 0.05, 10.0),
         (2, 5000, 4000, 0, 12, 0.06, 4.0, None, 0.2, 0.05, 10.0)],
        "report_id INT, total_p_plus BIGINT, total_p_minus BIGINT, total_pv_generated BIGINT, month_count BIGINT, "
        "price_kwh DOUBLE, price_kw DOUBLE, price_percent INT, supplier_price DOUBLE, sell_price DOUBLE, "
        "plant_power DOUBLE")
    out = {r.report_id: r for r in billing.with_plan_balances(df).collect()}
    assert out[1].balance_first is None and out[1].balance_second == 680.0 and out[1].best_plan == 0
    assert out[2].missing_kwh_third is None and out[2].balance_third is None and out[2].best_plan == 0


def test_f3_consumption_profile(spark):
    from solarledger.operators.metering import with_consumption_profile

    df = spark.createDataFrame([(1, 5000, 4000, 6000, 12), (2, 5000, 4000, 3000, 12), (3, 5000, 4000, 0, 12)],
                               "report_id INT, total_p_plus BIGINT, total_p_minus BIGINT, total_pv_generated BIGINT, "
                               "month_count BIGINT")
    out = {r.report_id: r for r in with_consumption_profile(df).collect()}
    assert (out[1].direct_consumption, out[1].total_total_consumption, out[1].direct_consumption_percent) == \
        (2000, 7000, 33.33)
    assert (out[1].avg_generation_month, out[1].avg_p_minus_month, out[1].avg_p_plus_month,
            out[1].avg_total_month, out[1].avg_direct_month) == (500, 333, 416, 583, 166)
    assert (out[2].direct_consumption, out[2].total_total_consumption, out[2].direct_consumption_percent) == \
        (0, 5000, 0.0)
    assert (out[3].direct_consumption_percent, out[3].avg_total_month) == (0.0, 416)


def test_f4_rounding_is_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (0.575,), (1.015,), (-0.001,)], "x DOUBLE")
    got = [r[0] for r in df.select(r2(F.col("x"))).collect()]
    assert got == [0.12, 0.55, 0.57, 1.01, 0.0]
    assert str(got[-1]) == "0.0"


def test_f5_mixed_batch_reasons(spark, tmp_path):
    junk = [h if i != 2 else ("junk", *h[1:]) for i, h in enumerate(F1_HOURS)]
    bad_number = [h if i != 3 else (h[0], "abc", *h[2:]) for i, h in enumerate(F1_HOURS)]
    no_q_minus_nov = [r for r in report_lines(5) if not (r[4] == "Q-" and r[3].startswith("2023-11"))]
    blank_q_minus_nov = [(r[0], r[1], r[2], r[3], r[4], None if (r[4] == "Q-" and r[3].startswith("2023-11")) else r[5], r[6])
                         for r in report_lines(6)]
    padded = [(r[0], r[1], r[2], r[3], r[4], f"  {r[5]} ", " 10.0 ") for r in report_lines(7)]
    lines = (report_lines(1) + report_lines(3, junk) + report_lines(4, bad_number) + no_q_minus_nov
             + blank_q_minus_nov + padded + report_lines(99))
    folder = write_tables(spark, tmp_path, {"meter_lines": lines, "meter_reports": catalogue(1, 2, 3, 4, 5, 6, 7)})
    status = {r.report_id: (r.accepted, r.reason) for r in jobs.validate_reports(spark, folder).collect()}
    assert status == {
        1: (True, None), 2: (False, "empty"), 3: (False, "bad_timestamp"), 4: (False, "bad_number"),
        5: (False, "missing_energy_type"), 6: (True, None), 7: (True, None),
    }
    monthly = {(r.report_id, r.month): r for r in jobs.monthly_energy(spark, folder).collect()}
    assert {k[0] for k in monthly} == {1, 6, 7}
    assert monthly[(6, dt.date(2023, 11, 1))].sum_q_minus == 0
    for m in (dt.date(2023, 9, 1), dt.date(2023, 10, 1), dt.date(2023, 11, 1)):
        assert monthly[(7, m)][2:] == monthly[(1, m)][2:]
    quarantine = jobs.quarantined_lines(spark, folder)
    assert {r.report_id for r in quarantine.collect()} == {3, 4, 5}
    assert jobs.normalize_readings(spark, folder).where(F.col("report_id").isin(3, 4, 5, 99)).count() == 0
    assert [tuple(r) for r in jobs.uncatalogued_lines(spark, folder).collect()] == [(99, 28, 1, 28)]


F6_PAGE = """<table><tbody>
<tr><td> 2023-10-29 03:00:00 </td><td><b>50</b></td><td>ignored</td></tr>
<tr><td>2023-10-29 03:00:00</td><td>45</td></tr>
<tr><td>2023-10-29 04:00:00</td><td>-1.5&nbsp;</td></tr>
<tr><td>only one cell</td></tr>
</tbody><tbody><tr><td>2023-10-29 05:00:00</td><td>999</td></tr></tbody></table>"""


def test_f6_price_pages_and_incremental_loads(spark, tmp_path):
    fetched = dt.datetime(2023, 10, 30, tzinfo=UTC)
    pages = [(1, dt.date(2023, 10, 29), fetched, F6_PAGE),
             (2, dt.date(2023, 10, 28), fetched, "<p>No data today.</p>"),
             (3, dt.date(2023, 10, 29), fetched + dt.timedelta(days=1),
              "<TABLE><TBODY><TR><TD>2023-10-29 04:00:00</TD><TD>7</TD></TR></TBODY></TABLE>")]
    ranges = [(1, "2024-02-28", "2024-03-01"), (2, "2024-03-01", "2024-02-28"), (3, "2023-10-29", "2023-10-29"),
              (4, "2023-13-01", "2023-12-01"), (5, None, "2023-01-01"), (6, " 2023-10-29", "2023-10-29")]
    folder = write_tables(spark, tmp_path, {"price_pages": pages, "fetch_ranges": ranges})
    extracted = [(r.page_id, r.row_pos, r.ts.hour, float(r.price)) for r in
                 jobs.extract_spot_prices(spark, folder).orderBy("page_id", "row_pos").collect()]
    assert extracted == [(1, 1, 3, 50.0), (1, 2, 3, 45.0), (1, 3, 4, -1.5), (3, 1, 4, 7.0)]
    spine = jobs.date_spine(spark, folder).collect()
    assert sorted((r.range_id, r.day) for r in spine) == [
        (1, dt.date(2024, 2, 28)), (1, dt.date(2024, 2, 29)), (1, dt.date(2024, 3, 1)), (3, dt.date(2023, 10, 29))]
    series = {r.ts.hour: (float(r.price), r.page_id) for r in jobs.build_spot_series(spark, folder).collect()}
    assert series == {3: (50.0, 1), 4: (-1.5, 1)}


def test_f6_stored_prices_always_win(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    files = (price_rows("spot/a.csv", F2_PRICES, t0)
             + price_rows("spot/b.csv", [("2023-10-29 03:00:00", "45"), ("2023-10-29 04:00:00", "-1.5")],
                          t0 + dt.timedelta(days=1))
             + price_rows("spot/c.csv", [("2023-10-29 03:00:00", "70"), ("2023-10-29 04:00:00", "-1.5")],
                          t0 + dt.timedelta(days=2)))
    folder = write_tables(spark, tmp_path, {"price_files": files})
    series = {r.ts: (float(r.price), r.file_path) for r in jobs.refresh_spot_prices(spark, folder).collect()}
    assert len(series) == 6
    assert series[dt.datetime(2023, 10, 29, 3)] == (50.0, "spot/a.csv")
    assert series[dt.datetime(2023, 10, 29, 4)] == (-1.5, "spot/b.csv")
    log = {r.file_path: (r.new_rows, r.status) for r in jobs.spot_load_summary(spark, folder).collect()}
    assert log == {"spot/a.csv": (5, "loaded"), "spot/b.csv": (1, "loaded"), "spot/c.csv": (0, "no_new_data")}
    assert jobs.new_spot_prices(spark, folder).count() == 0


def test_f7_generation_updates(spark, tmp_path):
    lines = report_lines(1)
    folder = write_tables(spark, tmp_path, {"meter_lines": lines, "meter_reports": catalogue(1), "generation_entries": [
        (1, 1, dt.date(2023, 9, 1), "100", 1, UPLOADED), (2, 1, dt.date(2023, 10, 1), "100", 1, UPLOADED),
        (3, 1, dt.date(2023, 11, 1), "100", 1, UPLOADED),
        (4, 1, dt.date(2023, 9, 1), "", 2, UPLOADED), (5, 1, dt.date(2023, 10, 1), "0", 2, UPLOADED),
        (6, 1, dt.date(2023, 11, 1), " 250 ", 2, UPLOADED),
        (7, 1, dt.date(2023, 11, 1), "-5", 3, UPLOADED), (8, 1, dt.date(2023, 11, 1), "12.5", 4, UPLOADED),
        (9, 1, dt.date(2023, 12, 1), "300", 5, UPLOADED)]})
    pv = {r.month: r.pv_generated for r in jobs.apply_generation_updates(spark, folder).collect()}
    assert pv == {dt.date(2023, 9, 1): 100, dt.date(2023, 10, 1): 0, dt.date(2023, 11, 1): 250}


def test_f7_tariff_snapshots_and_edits(spark, tmp_path):
    tariffs = [(1, dt.date(2023, 1, 1), 0.1, 1.0, 10, 0.2, 0.2, 0.2, 0.05, 0.0),
               (2, dt.date(2099, 1, 1), 0.2, 2.0, 20, 0.3, 0.3, 0.3, 0.06, 0.0),
               (3, dt.date(2024, 1, 1), 0.3, 3.0, 30, 0.4, 0.4, 0.4, 0.07, 0.0)]
    edits = [(1, 1, 1, 0.5, 5.0, 50, 0.5, 0.5, -1.0, UPLOADED),
             (2, 1, 2, 0.6, 6.0, 60, 0.6, 0.6, 8.0, UPLOADED + dt.timedelta(hours=1)),
             (3, 1, 3, None, 7.0, 70, 0.7, 0.7, 9.0, UPLOADED), (4, 42, 1, 0.1, 1.0, 1, 0.1, 0.1, 1.0, UPLOADED)]
    folder = write_tables(spark, tmp_path, {"meter_lines": report_lines(1) + report_lines(2),
                                            "meter_reports": catalogue(1, 2), "default_tariffs": tariffs,
                                            "tariff_edits": edits})
    snap = {r.report_id: r for r in jobs.assign_default_tariff(spark, folder).collect()}
    assert snap[2].price_kwh == 0.2 and snap[2].tariff_date == dt.date(2099, 1, 1)
    checked = {r.edit_id: r.reason for r in jobs.validate_tariff_edits(spark, folder).collect()}
    assert checked == {1: "negative_plant_power", 2: None, 3: "missing_term", 4: "unknown_report"}
    updated = {r.report_id: r for r in jobs.update_report_tariffs(spark, folder).collect()}
    assert (updated[1].price_kwh, updated[1].plant_power, updated[1].edit_id) == (0.6, 8.0, 2)
    assert updated[1].supplier_price_day == 0.3 and updated[1].tariff_date == dt.date(2099, 1, 1)
    assert updated[2].edit_id is None and updated[2].price_kwh == 0.2


def test_f7_empty_catalogue_gives_zero_tariff(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"meter_lines": report_lines(1), "meter_reports": catalogue(1)})
    (row,) = jobs.assign_default_tariff(spark, folder).collect()
    assert row.tariff_date == UPLOADED.date() + dt.timedelta(days=0)
    assert (row.price_kwh, row.price_percent, row.plant_power) == (0.0, 0, 0.0)
    assert row.updated_at.replace(tzinfo=UTC) == UPLOADED + dt.timedelta(minutes=1)


def test_f7_default_tariff_changes(spark, tmp_path):
    d = dt.date(2024, 1, 1)
    base = [(1, d, 0.1, 1.0, 10, 0.2, 0.2, 0.2, 0.05, 0.0), (2, d, 0.1, 1.0, 10, 0.2, 0.2, 0.2, 0.05, 0.0)]
    full = (d, 0.3, 3.0, 30, 0.4, 0.4, 0.4, 0.07)
    changes = [
        (10, 1, "insert", 3, *full, -1.0),            # new id, negative plant power is fine here
        (11, 2, "insert", 1, *full, 0.0),             # id present: rejected
        (12, 3, "delete", 2, *([None] * 9)),          # removes 2
        (13, 4, "update", 2, *full, 0.0),             # 2 is gone: rejected
        (14, 5, "insert", 2, *full, 5.0),             # 2 comes back
        (15, 6, "update", 1, None, *full[1:], 0.0),   # missing date: rejected
        (16, 7, "upsert", 1, *full, 0.0),             # unknown action: rejected
        (17, 8, "delete", 77, *([None] * 9)),         # unknown id: rejected
    ]
    folder = write_tables(spark, tmp_path, {"default_tariffs": base, "tariff_changes": changes})
    cat = {r.tariff_id: r for r in jobs.maintain_default_tariffs(spark, folder).collect()}
    assert sorted(cat) == [1, 2, 3]
    assert cat[1].price_kwh == 0.1 and cat[2].plant_power == 5.0 and cat[3].plant_power == -1.0
    valid = {r.change_id: r.valid for r in jobs.validate_default_tariffs(spark, folder).collect()}
    assert valid == {10: True, 11: True, 13: True, 14: True, 15: False}


def test_f7_deletes_detaches_and_listing(spark, tmp_path):
    lines = sum((report_lines(i) for i in range(1, 6)), [])
    reports = catalogue(1, 2, 3, 4, 5, owner=7)
    folder = write_tables(spark, tmp_path, {
        "meter_lines": lines, "meter_reports": reports,
        "report_deletions": [(2, UPLOADED), (2, UPLOADED), (404, UPLOADED)],
        "owner_closures": [(7, UPLOADED), (7, UPLOADED), (8, UPLOADED)]})
    kept = {r.report_id for r in jobs.delete_reports(spark, folder).collect()}
    assert kept == {1, 3, 4, 5}
    assert {r.owner_id for r in jobs.detach_closed_owners(spark, folder).collect()} == {None}
    listing = {r.report_id: (r.position, r.page, r.num_pages) for r in jobs.list_reports(spark, folder).collect()}
    assert listing == {5: (1, 1, 2), 4: (2, 1, 2), 3: (3, 1, 2), 2: (4, 1, 2), 1: (5, 2, 2)}


def test_price_line_reasons(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    texts = [("2023-10-29 03:00:00", "50"), ("2023-10-29T03:00+02:00", "50"), ("junk+03:00", "50"),
             ("2023-10-29 04:00:00Z", "1"), ("2023-10-29", "1"), (" 2023-10-29 05:00:00 ", " -1.5 "),
             ("2023-02-30 05:00:00", "1"), ("2023-10-29 06:00:00", "n/a"), ("2023-10-29 07:00:00", ""),
             ("2023-10-29 08:00:00", "1,5"), (None, "1")]
    folder = write_tables(spark, tmp_path, {"price_files": price_rows("spot/r.csv", texts, t0)})
    got = {r.line_no: (r.reason, r.valid) for r in jobs.read_spot_files(spark, folder).collect()}
    assert got == {1: (None, True), 2: ("offset", False), 3: ("offset", False), 4: ("offset", False),
                   5: ("bad_timestamp", False), 6: (None, True), 7: ("bad_timestamp", False),
                   8: ("bad_price", False), 9: ("bad_price", False), 10: ("bad_price", False),
                   11: ("bad_timestamp", False)}
