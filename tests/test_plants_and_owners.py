"""Batteries, outages and owners' months against plain Python over the readings they rest on."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest

from solarledger import jobs
from solarledger.functions.ranking import median_in_group
from solarledger.operators import billing, plants
from tests.conftest import sf_dir

DATASETS = ["odd", "sf0.01"]


def cents(x) -> float:
    return round(float(x) * 100) / 100 + 0.0


@pytest.mark.parametrize("dataset", DATASETS)
def test_battery_matches_an_hour_by_hour_run(spark, dataset):
    hours = defaultdict(lambda: defaultdict(lambda: {"P+": Decimal(0), "P-": Decimal(0), "price": None}))
    for r in jobs.hourly_values(spark, sf_dir(dataset)).collect():
        hour = hours[r.report_id][r.ts]
        hour[r.energy_type] += r.kwh or 0
        hour["price"] = r.price
    expected = {}
    for report, series in hours.items():
        for capacity in (5, 10, 20):
            charge = stored = used = bought = sold = saved = Decimal(0)
            for ts in sorted(series):
                imp, exp, price = max(series[ts]["P+"], 0), max(series[ts]["P-"], 0), series[ts]["price"]
                x = min(exp, capacity - charge)
                y = min(imp, charge + x)
                charge += x - y
                stored, used, bought, sold = stored + x, used + y, bought + imp - y, sold + exp - x
                saved += (y - x) * (price or 0) / 1000
            expected[report, capacity] = (*map(float, (stored, used, bought, sold)), cents(saved))
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.simulate_battery(spark, sf_dir(dataset)).collect()}
    assert got == expected
    assert expected or dataset == "odd"  # no report is accepted there


def test_battery_with_blank_negative_and_unpriced_hours(spark):
    """Invented readings: 6 kWh kept at 100 EUR/MWh, 2 used at 300, 1 at no price; a negative export counts as 0."""
    day = dt.datetime(2024, 5, 1)
    lines = [(0, "P-", "4", "100"), (0, "P-", "2", "100"), (0, "P+", None, "100"), (1, "P+", "2", "300"), (2, "P+", "1", None),
             (3, "P-", "-8", "50"), (3, "P-", None, "50")]
    rows = [(7, day + dt.timedelta(hours=h), t, k and Decimal(k), p and Decimal(p)) for h, t, k, p in lines]
    schema = "report_id BIGINT, ts TIMESTAMP_NTZ, energy_type STRING, kwh DECIMAL(14,4), price DECIMAL(12,4)"
    got = plants.simulate_battery(spark.createDataFrame(rows, schema), [5, 10]).collect()
    assert sorted(map(tuple, got)) == [(7, 5, 5.0, 3.0, 0.0, 1.0, 0.1), (7, 10, 6.0, 3.0, 0.0, 0.0, 0.0)]
    assert plants.simulate_battery(spark.createDataFrame([], schema)).isEmpty()


def outages(daily: dict) -> dict:
    """Outage runs of {(report, day): export}."""
    exports = defaultdict(list)
    for (report, _), export in daily.items():
        exports[report].append(export)
    means = {r: sum(x) / len(x) for r, x in exports.items() if sum(x) > 0}
    levels = defaultdict(dict)
    for (report, day), export in daily.items():
        if report in means:
            levels[day][report] = export / means[report]
    runs, last = {}, {}
    for day in sorted(levels):
        fleet = median(levels[day].values())
        for report, level in levels[day].items():
            if level < 0.1 and fleet >= 0.5:
                first, previous = last.get(report, (day, None))
                if previous != day - dt.timedelta(days=1):
                    first = day
                last[report] = (first, day)
                _, days, lost = runs.get((report, first), (None, 0, 0.0))
                runs[report, first] = (day, days + 1, lost + means[report] * fleet - daily[report, day])
    return runs


def assert_same_runs(rows, expected):
    assert {(r.report_id, r.first_day): (r.last_day, r.days) for r in rows} == {k: v[:2] for k, v in expected.items()}
    for r in rows:
        assert r.lost_kwh == pytest.approx(expected[r.report_id, r.first_day][2])


def test_outages_of_made_up_plants(spark):
    """Invented plants: some stop for days, one never exports, dull days lower all of them, days are missing."""
    rng, start, daily = random.Random(5), dt.date(2024, 2, 20), {}
    for d in range(40):
        sun = 0.2 if d % 9 == 4 else 1.0
        for plant in range(12):
            stopped = plant == 3 and d in (5, 6, 7, 12) or plant == 8 and 20 <= d < 26 or plant == 11
            if not (plant == 3 and d == 13 or rng.random() < 0.05):
                daily[plant, start + dt.timedelta(days=d)] = 0.0 if stopped else round(sun * (10 + plant) * rng.uniform(0.8, 1.2), 4)
    rows = [(p, day, export) for (p, day), export in daily.items()]
    result = plants.find_plant_outages(spark.createDataFrame(rows, "report_id BIGINT, day DATE, export DOUBLE")).collect()
    expected = outages(daily)
    assert len(expected) >= 3
    assert_same_runs(result, expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_outages_match_python(spark, dataset):
    daily = defaultdict(Decimal)
    for r in jobs.normalize_readings(spark, sf_dir(dataset)).where("energy_type = 'P-' AND kwh IS NOT NULL").collect():
        daily[r.report_id, r.ts.date()] += r.kwh
    assert_same_runs(jobs.find_plant_outages(spark, sf_dir(dataset)).collect(), outages({k: float(v) for k, v in daily.items()}))


def test_median_with_ties_and_even_counts(spark):
    rng = random.Random(3)
    groups = {g: [rng.choice([0.0, 0.0, rng.uniform(-2, 2)]) for _ in range(n)] for g, n in enumerate([1, 2, 3, 10, 501, 1000])}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g INT, v DOUBLE")
    assert {r.g: r.median for r in median_in_group(df, ["g"], "v", 0.01).collect()} == {g: median(v) for g, v in groups.items()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_owner_months_match_their_reports(spark, dataset):
    base = sf_dir(dataset)
    copies = {r.report_id for r in jobs.repeated_uploads(spark, base).collect() if r.report_id != r.first_report_id}
    owner = {r.report_id: r.owner_id for r in spark.read.parquet(f"{base}/meter_reports.parquet").collect()}
    terms = {r.report_id: r for r in jobs.update_report_tariffs(spark, base).collect()}
    spot = {(r.report_id, r.month): r for r in jobs.net_billing(spark, base).collect() if r.month}
    months = defaultdict(list)
    for r in jobs.monthly_energy(spark, base).collect():
        if owner[r.report_id] is not None and r.report_id not in copies:
            months[owner[r.report_id], r.month].append(r)

    def least_balance(month, t) -> float | None:
        i, e = month.sum_p_plus, month.sum_p_minus
        trade = None
        if None not in (t.supplier_price, t.sell_price):
            trade = cents(max(0, i - e) * t.supplier_price) - cents(max(0, e - i) * t.sell_price)
        found = []
        if trade is not None and t.price_kwh is not None:
            found.append(cents(cents(min(i, e) * t.price_kwh) + trade))
        if trade is not None and None not in (t.price_kw, t.plant_power):
            found.append(cents(cents(t.price_kw * t.plant_power) + trade))
        if trade is not None and t.price_percent is not None:
            kept = e * (100 - t.price_percent) / 100
            found.append(cents(cents(int(max(0, i - kept)) * t.supplier_price) - cents(int(max(0, kept - i)) * t.sell_price)))
        return min(found, default=None)

    expected = {}
    for key, rows in months.items():
        plan = [least_balance(r, terms[r.report_id]) for r in rows]
        priced = [spot[r.report_id, r.month] for r in rows if spot]
        expected[key] = (
            len(rows), sum(r.sum_p_plus for r in rows), sum(r.sum_p_minus for r in rows),
            cents(sum(r.p_plus + r.p_minus for r in priced)) if spot else None,
            sum(r.unpriced_rows for r in priced) if spot else None,
            None if None in plan else cents(sum(plan)))
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.owner_monthly_dashboard(spark, base).collect()}
    assert got == expected
    assert expected or dataset == "odd"  # no report is accepted there


def test_owner_month_without_prices_or_terms(spark):
    """Invented reports of one owner: 3 repeats 1, 2 has no tariff terms, and there are no prices at all."""
    month = dt.date(2024, 5, 1)
    reports = spark.createDataFrame([(1, 9), (2, 9), (3, 9), (4, None)], "report_id BIGINT, owner_id BIGINT")
    copies = spark.createDataFrame([(1, 1), (3, 1)], "report_id BIGINT, first_report_id BIGINT")
    monthly = spark.createDataFrame([(r, m, 100, 40) for r in (1, 2, 3, 4) for m in (month, dt.date(2024, 6, 1)) if (r, m) != (2, month)],
                                    "report_id BIGINT, month DATE, sum_p_plus BIGINT, sum_p_minus BIGINT")
    spot = spark.createDataFrame([], "report_id BIGINT, month DATE, p_plus DOUBLE, p_minus DOUBLE, unpriced_rows BIGINT")
    terms = spark.createDataFrame([(1, 0.05, 1.0, 10, 0.2, 0.1, 5.0)], "report_id BIGINT, price_kwh DOUBLE, price_kw DOUBLE, "
                                  "price_percent INT, supplier_price DOUBLE, sell_price DOUBLE, plant_power DOUBLE")
    got = billing.owner_monthly_dashboard(reports, copies, monthly, spot, terms).orderBy("month").collect()
    # The third plan is cheapest: 64 kWh are bought at 0.2.
    assert [tuple(r) for r in got] == [(9, month, 1, 100, 40, None, None, 12.8), (9, dt.date(2024, 6, 1), 2, 200, 80, None, None, None)]
