"""Queries without reference SQL, checked against brute-force Python or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import html
import math
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from solarledger import jobs
from solarledger.operators.estimate import estimate_missing_generation
from solarledger.tables import TARIFF_TERMS
from tests.conftest import sf_dir

COLUMNS = ("tariff_id", "tariff_date", *TARIFF_TERMS)


def _finite(v) -> bool:
    return v is not None and not (isinstance(v, float) and (math.isnan(v) or math.isinf(v)))


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_tariff_changes_match_sequential_application(spark, dataset):
    base = sf_dir(dataset)
    catalogue = {r.tariff_id: tuple(r[c] for c in COLUMNS) for r in spark.read.parquet(f"{base}/default_tariffs.parquet").collect()}
    changes = sorted(spark.read.parquet(f"{base}/tariff_changes.parquet").collect(), key=lambda r: (r.seq, r.change_id))
    for ch in changes:
        fields_ok = ch.tariff_date is not None and all(_finite(ch[t]) for t in TARIFF_TERMS)
        present = ch.tariff_id in catalogue
        if ch.action == "insert" and not present and fields_ok:
            catalogue[ch.tariff_id] = tuple(ch[c] for c in COLUMNS)
        elif ch.action == "update" and present and fields_ok:
            catalogue[ch.tariff_id] = tuple(ch[c] for c in COLUMNS)
        elif ch.action == "delete" and present:
            del catalogue[ch.tariff_id]
    got = {r.tariff_id: tuple(r[c] for c in COLUMNS) for r in jobs.maintain_default_tariffs(spark, base).collect()}
    assert sorted(got) == sorted(catalogue)
    for k in got:
        assert repr(got[k]) == repr(catalogue[k])


def test_quantiles_stay_within_the_rank_bound(spark):
    base = sf_dir("sf0.01")
    readings = jobs.normalize_readings(spark, base).where(F.col("energy_type").isin("P+", "P-") & F.col("kwh").isNotNull())
    values = {}
    for r in readings.select("report_id", "energy_type", "kwh").collect():
        values.setdefault((r.report_id, r.energy_type), []).append(float(r.kwh))
    out = jobs.approx_hourly_quantiles(spark, base).collect()
    assert len(out) == len(values)
    for row in out:
        xs = sorted(values[(row.report_id, row.energy_type)])
        n = len(xs)
        assert row.n == n and row.max_kwh == xs[-1]
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (row, q)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


class _FirstBody(HTMLParser):
    """Rows of the first <tbody> as lists of cell texts, with Python's own HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.done, self.rows, self.cell = 0, False, [], None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "tbody":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.rows.append([])
        elif self.depth and tag == "td" and self.rows:
            self.cell = []

    def handle_endtag(self, tag):
        if tag == "tbody" and self.depth:
            self.depth, self.done = 0, True
        elif tag == "td" and self.cell is not None:
            self.rows[-1].append("".join(self.cell))
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def _clean(text: str) -> str:
    return html.unescape(text).strip(" \t\n\r\f\v\xa0")


def test_page_extraction_matches_an_html_parser(spark):
    base = sf_dir("odd")
    expected = set()
    for page in spark.read.parquet(f"{base}/price_pages.parquet").collect():
        if not re.search(r"(?i)<tbody\b", page.html):
            continue
        p = _FirstBody()
        p.feed(page.html)
        for pos, cells in enumerate(p.rows, start=1):
            if len(cells) < 2:
                continue
            ts_t, price_t = _clean(cells[0]), _clean(cells[1])
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts_t):
                continue
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", price_t):
                continue
            try:
                ts = dt.datetime.strptime(ts_t, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            expected.add((page.page_id, pos, ts, round(float(price_t), 4)))
    got = {(r.page_id, r.row_pos, r.ts, float(r.price)) for r in jobs.extract_spot_prices(spark, base).collect()}
    assert got == expected


def test_generation_estimate_beats_export_on_held_out_months(spark):
    # Invented fleet: generation is a seasonal multiple of export, different per report.
    season = {m: 1.2 + 0.1 * abs(6 - m) for m in range(1, 13)}
    monthly, entries, held_out, eid = [], [], {}, 0
    for rid in range(1, 41):
        own = 1.0 + (rid % 5) * 0.05
        for m in range(1, 13):
            month = dt.date(2023, m, 1)
            export = 100 + 17 * rid + 23 * m
            truth = round(export * season[m] * own)
            monthly.append((rid, month, 500, export, 0, 0, 0))
            if (rid + m) % 4 == 0:
                held_out[(rid, month)] = truth
            else:
                eid += 1
                entries.append((eid, rid, month, str(truth), eid, dt.datetime(2024, 1, 1)))
    mdf = spark.createDataFrame(monthly, "report_id BIGINT, month DATE, sum_p_plus BIGINT, sum_p_minus BIGINT, "
                                         "sum_q_plus BIGINT, sum_q_minus BIGINT, pv_generated BIGINT")
    edf = spark.createDataFrame(entries, "entry_id BIGINT, report_id BIGINT, month DATE, value STRING, seq BIGINT, "
                                         "entered_at TIMESTAMP")
    from solarledger.operators.metering import apply_generation_updates, classify_generation_entries

    classified = classify_generation_entries(edf, mdf)
    est = {(r.report_id, r.month): r for r in
           estimate_missing_generation(apply_generation_updates(mdf, classified), classified).collect()}
    assert set(est) == set(held_out)
    model = sum(abs(est[k].estimated_pv_generated - v) / v for k, v in held_out.items()) / len(held_out)
    naive = sum(abs(est[k].sum_p_minus - v) / v for k, v in held_out.items()) / len(held_out)
    assert model < 0.12 and model < naive / 2
    assert all(e.estimated_pv_generated >= e.sum_p_minus for e in est.values())


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_generation_estimate_covers_exactly_the_months_without_entries(spark, dataset):
    base = sf_dir(dataset)
    monthly = {(r.report_id, r.month) for r in jobs.monthly_energy(spark, base).collect()}
    entries = spark.read.parquet(f"{base}/generation_entries.parquet").collect()
    entered = {(e.report_id, e.month) for e in entries
               if e.value is not None and re.fullmatch(r"[0-9]+", e.value.strip(" \t\n\r\f\v\xa0"))
               and (e.report_id, e.month) in monthly}
    est = jobs.estimate_missing_generation(spark, base).collect()
    assert {(r.report_id, r.month) for r in est} == monthly - entered
    assert all(r.estimated_pv_generated is None or r.estimated_pv_generated >= r.sum_p_minus for r in est)
