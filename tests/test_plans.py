"""Physical plan checks: broadcasts where bounded, no Python evaluation, windows partitioned."""

from __future__ import annotations

from datetime import datetime

import pytest

from solarledger import jobs
from solarledger.batch import Batch
from tests.conftest import sf_dir, write_tables

LAZY_QUERIES = [
    "validate_reports", "normalize_readings", "monthly_energy", "compare_plans", "plan_balances", "net_billing",
    "hourly_values", "report_line_anomalies", "list_reports", "spot_coverage_gaps", "spot_load_summary",
    "page_vs_file_prices", "repeated_uploads",
    "partial_months", "approx_hourly_quantiles", "negative_price_exposure", "reprice_with_latest_tariff",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation_in_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_prices_are_broadcast_to_readings(spark):
    text = plan_text(jobs.hourly_values(spark, sf_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


def test_gap_readings_are_counted_while_the_lines_are_validated(spark):
    # What is left after that one pass reads stored counts, not the raw lines a second time.
    assert "ts_text" not in plan_text(jobs.spot_coverage_gaps(spark, sf_dir("sf0.001")))


def test_price_files_that_repeat_hours_do_not_raise_the_broadcast_bound(spark, tmp_path):
    loaded = datetime(2024, 1, 1)
    lines = [(f"file{f}", loaded, h + 1, f"2023-01-01 0{h}:00:00", "1.5") for f in range(5) for h in range(3)]
    assert Batch(spark, write_tables(spark, tmp_path, {"price_files": lines})).series_bound == 3


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(jobs.hourly_values(spark, sf_dir("sf0.001")))
    assert "In(energy_type, [P+,P-])" in text
    assert "ReadSchema: struct<report_id:bigint,line_no:int,ts_text:string,energy_type:string,kwh_text:string>" in text


@pytest.mark.parametrize("name", ["report_line_anomalies", "list_reports", "maintain_default_tariffs"])
def test_every_window_is_partitioned(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for line in text.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            assert "], [" in line and not line.rstrip().endswith("[], [")


def test_site_history_sorts_the_lines_once(spark):
    text = plan_text(jobs.site_energy_history(spark, sf_dir("sf0.001")))
    assert text.count("hashpartitioning(hour_start") == 1 and "collect_set" not in text
    assert len([line for line in text.splitlines() if "Sort [" in line and "hour_start" in line]) == 1


@pytest.mark.parametrize("name", ["normalize_readings", "hourly_values"])
def test_meter_stamps_are_read_by_one_cast(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert "as timestamp)" in text and "make_timestamp" not in text and "convert_timezone" not in text
