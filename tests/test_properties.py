"""Properties that hold for any input: rounding, plan invariants, idempotent loads, batch independence."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from solarledger import jobs
from solarledger.functions.rounding import r2
from solarledger.operators import billing
from tests.conftest import sf_dir, write_tables

TOTALS_DDL = ("report_id INT, total_p_plus BIGINT, total_p_minus BIGINT, total_pv_generated BIGINT, "
              "month_count BIGINT, price_kwh DOUBLE, price_kw DOUBLE, price_percent INT, supplier_price DOUBLE, "
              "sell_price DOUBLE, plant_power DOUBLE")


def test_r2_matches_numpy_half_even_rounding(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.integers(-200000, 200000, 3000) / 1000.0, rng.normal(0, 1e4, 3000)])
    df = spark.createDataFrame([(float(v),) for v in values], "x DOUBLE")
    got = [r[0] for r in df.select(r2(F.col("x"))).collect()]
    want = [float(np.round(v, 2)) + 0.0 for v in values]
    assert got == want


tariff = st.tuples(
    st.integers(0, 50000), st.integers(0, 50000), st.integers(1, 24),
    st.floats(0, 0.5), st.floats(0, 10), st.integers(0, 100), st.floats(0, 0.5), st.floats(0, 0.5), st.floats(0, 30),
)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(tariff, min_size=20, max_size=40), st.integers(0, 10000))
def test_plan_invariants(spark, cases, generation):
    rows = [(k, i, e, generation, n, pk, pw, pp, sp, se, pl) for k, (i, e, n, pk, pw, pp, sp, se, pl) in enumerate(cases)]
    out = billing.with_plan_balances(spark.createDataFrame(rows, TOTALS_DDL)).collect()
    none_gen = billing.with_plan_balances(
        spark.createDataFrame([(*r[:3], 0, *r[4:]) for r in rows], TOTALS_DDL)).collect()
    for a, b in zip(sorted(out), sorted(none_gen)):
        # Missing and unused energy are never both positive.
        assert not (a.missing_kwh_first > 0 and a.unused_kwh_first > 0)
        assert not (a.missing_kwh_third > 0 and a.unused_kwh_third > 0)
        # Entered generation never moves a balance.
        assert (a.balance_first, a.balance_second, a.balance_third) == (b.balance_first, b.balance_second,
                                                                         b.balance_third)
        # The winner is strictly cheapest, or there is none.
        bal = {1: a.balance_first, 2: a.balance_second, 3: a.balance_third}
        if a.best_plan:
            assert all(bal[a.best_plan] < v for k, v in bal.items() if k != a.best_plan)
        else:
            low = min(bal.values())
            assert sum(1 for v in bal.values() if v == low) >= 2


def test_a_report_scores_the_same_alone_as_in_a_batch(spark, tmp_path):
    base = sf_dir("sf0.001")
    whole = {r.report_id: r for r in jobs.compare_plans(spark, base).collect()}
    some = sorted(whole)[:3]
    tables = {}
    for name in ("meter_lines", "meter_reports", "generation_entries", "tariff_edits"):
        df = spark.read.parquet(f"{base}/{name}.parquet").where(F.col("report_id").isin(some))
        tables[name] = [tuple(r) for r in df.collect()]
    tables["default_tariffs"] = [tuple(r) for r in spark.read.parquet(f"{base}/default_tariffs.parquet").collect()]
    folder = write_tables(spark, tmp_path, tables)
    alone = {r.report_id: r for r in jobs.compare_plans(spark, folder).collect()}
    assert sorted(alone) == some
    for rid in some:
        assert alone[rid] == whole[rid]
