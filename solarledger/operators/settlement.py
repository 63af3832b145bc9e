"""Hourly settlement at spot prices (net billing).

Every import (P+) and export (P-) reading is valued at the price of its
wall-clock hour: value_eur = kwh * price / 1000.  Import costs money, export
earns it, and negative prices pass straight through.

The price series has at most one row per hour of the covered period, so it is
broadcast to the readings when its row bound allows; the readings themselves
are never shuffled for the join.  Money is summed as exact decimals and only
then converted to double and rounded to cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarledger.functions.joins import broadcast_within
from solarledger.functions.rounding import r2
from solarledger.functions.timeparse import month_start

COVERAGE_COLUMNS = ("user_start_date", "user_end_date", "start_date", "end_date")


def active_energy(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("energy_type").isin("P+", "P-"))


def priced_readings(readings: DataFrame, series: DataFrame, series_bound: int | None) -> DataFrame:
    """Import and export readings with the price of their hour (NULL when unpriced) and exact value."""
    prices = broadcast_within(series.select("ts", "price"), series_bound)
    return (
        active_energy(readings)
        .join(prices, "ts", "left")
        .withColumn("value_exact", F.col("kwh") * F.col("price") * F.lit(Decimal("0.001")))
    )


def month_settlement(lines: DataFrame, series: DataFrame, series_bound: int | None, zone: str,
                     fingerprint: bool = False) -> DataFrame:
    """Month statistics of raw lines together with their spot value, in one pass over the lines.

    Every line is parsed once and looked up in the broadcast price series; the
    per-(report, month) aggregate carries the validation statistics of
    month_stats plus exact import and export values, unpriced rows, and the
    energy and value of the rows that have both a price and a quantity.
    Rejected reports are dropped afterwards, from this small aggregate.  With
    `fingerprint` it also sums the reading hashes, as month_stats does.
    """
    from solarledger.operators.metering import FINGERPRINT, finish_stats, parse_lines, reading_hashes, stats_aggregates

    prices = broadcast_within(series.select("ts", "price"), series_bound)
    parsed = parse_lines(lines, zone).join(prices, "ts", "left").withColumn(
        "value_exact", F.col("kwh") * F.col("price") * F.lit(Decimal("0.001")))
    is_in, is_out = F.col("energy_type") == "P+", F.col("energy_type") == "P-"
    both = F.col("price").isNotNull() & F.col("kwh").isNotNull()
    extra = [
        F.sum(F.when(is_in, F.col("value_exact"))).alias("v_in"),
        F.sum(F.when(is_out, F.col("value_exact"))).alias("v_out"),
        F.count_if((is_in | is_out) & F.col("price").isNull()).alias("unpriced_rows"),
        F.count_if((is_in | is_out) & both).alias("valued_rows"),
        F.sum(F.when(is_out & both, F.col("kwh"))).alias("valued_kwh_out"),
        F.sum(F.when(is_in & both, F.col("kwh"))).alias("valued_kwh_in"),
    ]
    if fingerprint:
        parsed = parsed.select("*", *reading_hashes())
        extra += [F.sum(h).alias(h) for h in FINGERPRINT]
    return finish_stats(parsed.groupBy("report_id", "month").agg(*stats_aggregates(), *extra))


def settled_months(settled: DataFrame, accepted: DataFrame) -> DataFrame:
    """monthly_values of the accepted reports, from month_settlement."""
    return (
        settled.where(F.col("month").isNotNull() & ((F.col("n_p_plus") + F.col("n_p_minus")) > 0))
        .join(accepted, "report_id", "left_semi")
        .select("report_id", "month", "v_in", "v_out", "unpriced_rows")
    )


def capture_prices_from_settlement(settled: DataFrame, accepted: DataFrame) -> DataFrame:
    """export_capture_price from month_settlement: months with at least one priced quantity."""
    sums = (
        settled.where(F.col("valued_rows") > 0).join(accepted, "report_id", "left_semi")
        .select(
            "report_id", "month",
            F.coalesce(F.col("valued_kwh_out"), F.lit(0)).cast("double").alias("export_kwh"),
            F.coalesce(F.col("v_out"), F.lit(0)).cast("double").alias("export_eur"),
            F.coalesce(F.col("valued_kwh_in"), F.lit(0)).cast("double").alias("import_kwh"),
            F.coalesce(F.col("v_in"), F.lit(0)).cast("double").alias("import_eur"),
        )
    )

    def price(eur: str, kwh: str):
        return F.when(F.col(kwh) != 0, F.col(eur) / F.col(kwh) * F.lit(1000.0))

    return sums.select(
        "report_id", "month", "export_kwh", "export_eur", price("export_eur", "export_kwh").alias("export_price"),
        "import_kwh", "import_eur", price("import_eur", "import_kwh").alias("import_price"),
    )


def hourly_values(priced: DataFrame) -> DataFrame:
    return priced.select("report_id", "line_no", "ts", "energy_type", "kwh", "price",
                         F.col("value_exact").cast("double").alias("value_eur"))


def series_bounds(series: DataFrame):
    """First and last priced hour as two scalar columns (NULL when there are no prices)."""
    b = series.select(F.struct(F.min("ts").alias("lo"), F.max("ts").alias("hi"))).scalar()
    return b["lo"], b["hi"]


def report_coverage(month_stats_accepted: DataFrame, series: DataFrame) -> DataFrame:
    """Each accepted report's first and last reading hour beside the series' first and last hour."""
    lo, hi = series_bounds(series)
    return (
        month_stats_accepted.groupBy("report_id")
        .agg(F.min("min_ts").alias("user_start_date"), F.max("max_ts").alias("user_end_date"))
        .select("report_id", "user_start_date", "user_end_date", lo.alias("start_date"), hi.alias("end_date"))
    )


def monthly_values(priced: DataFrame) -> DataFrame:
    """Exact monthly value of import (v_in) and export (v_out) per report, and its unpriced rows."""
    is_in, is_out = F.col("energy_type") == "P+", F.col("energy_type") == "P-"
    return priced.groupBy("report_id", month_start(F.col("ts")).alias("month")).agg(
        F.sum(F.when(is_in, F.col("value_exact"))).alias("v_in"),
        F.sum(F.when(is_out, F.col("value_exact"))).alias("v_out"),
        F.count_if(F.col("price").isNull()).alias("unpriced_rows"),
    )


def net_billing_statement(monthly: DataFrame, coverage: DataFrame, series: DataFrame) -> DataFrame:
    """Monthly rows plus a total row (month NULL) with balance and verdict, each with the coverage bounds.

    Totals are rounded from the exact sums over all months, so they can differ
    from the sum of the rounded months.  No prices at all give no rows.
    """
    totals = monthly.groupBy("report_id").agg(
        F.sum("v_in").alias("v_in"), F.sum("v_out").alias("v_out"), F.sum("unpriced_rows").alias("unpriced_rows"))

    def money(df: DataFrame, month) -> DataFrame:
        return df.select(
            "report_id", month.alias("month"),
            r2(F.coalesce(F.col("v_in"), F.lit(0)).cast("double")).alias("p_plus"),
            r2(-F.coalesce(F.col("v_out"), F.lit(0)).cast("double")).alias("p_minus"),
            F.col("unpriced_rows").cast("bigint").alias("unpriced_rows"),
        )

    month_rows = money(monthly, F.col("month")).select(
        "*", F.lit(None).cast("double").alias("total_balance"), F.lit(None).cast("string").alias("verdict"))
    total_rows = money(totals, F.lit(None).cast("date")).withColumn(
        "total_balance", r2(F.col("p_plus") + F.col("p_minus")))
    total_rows = total_rows.withColumn(
        "verdict",
        F.when(F.col("total_balance") > 0, F.lit("pay"))
        .when(F.col("total_balance") < 0, F.lit("income"))
        .otherwise(F.lit("even")),
    )
    lo, _ = series_bounds(series)
    return (
        month_rows.unionByName(total_rows)
        .where(lo.isNotNull())
        .join(coverage, "report_id", "inner")
        .select("report_id", "month", "p_plus", "p_minus", "unpriced_rows", "total_balance", "verdict",
                *COVERAGE_COLUMNS)
    )


def net_billing(priced: DataFrame, coverage: DataFrame, series: DataFrame) -> DataFrame:
    """Monthly payments and income per report plus a total row with balance and verdict."""
    return net_billing_statement(monthly_values(priced), coverage, series)


def negative_price_exposure(priced: DataFrame, accepted: DataFrame) -> DataFrame:
    """What each report pays for export and earns for import in hours with negative prices."""
    is_in, is_out = F.col("energy_type") == "P+", F.col("energy_type") == "P-"
    neg = priced.where(F.col("price") < 0).groupBy("report_id").agg(
        F.count_distinct("ts").alias("negative_hours"),
        F.sum(F.when(is_out, F.col("kwh"))).alias("export_kwh"),
        F.sum(F.when(is_in, F.col("kwh"))).alias("import_kwh"),
        F.sum(F.when(is_out, F.col("value_exact"))).alias("v_out"),
        F.sum(F.when(is_in, F.col("value_exact"))).alias("v_in"),
    )
    zero = F.lit(0)
    return accepted.join(neg, "report_id", "left").select(
        "report_id",
        F.coalesce(F.col("negative_hours"), zero).cast("bigint").alias("negative_hours"),
        F.coalesce(F.col("export_kwh"), zero).cast("double").alias("export_kwh"),
        F.coalesce(F.col("import_kwh"), zero).cast("double").alias("import_kwh"),
        r2(-F.coalesce(F.col("v_out"), zero).cast("double")).alias("export_cost_eur"),
        r2(-F.coalesce(F.col("v_in"), zero).cast("double")).alias("import_income_eur"),
    )


def export_capture_price(priced: DataFrame) -> DataFrame:
    """Average price captured by export and paid for import per report and month (EUR per MWh)."""
    is_in, is_out = F.col("energy_type") == "P+", F.col("energy_type") == "P-"
    sums = (
        priced.where(F.col("price").isNotNull() & F.col("kwh").isNotNull())
        .groupBy("report_id", month_start(F.col("ts")).alias("month"))
        .agg(
            F.coalesce(F.sum(F.when(is_out, F.col("kwh"))), F.lit(0)).cast("double").alias("export_kwh"),
            F.coalesce(F.sum(F.when(is_out, F.col("value_exact"))), F.lit(0)).cast("double").alias("export_eur"),
            F.coalesce(F.sum(F.when(is_in, F.col("kwh"))), F.lit(0)).cast("double").alias("import_kwh"),
            F.coalesce(F.sum(F.when(is_in, F.col("value_exact"))), F.lit(0)).cast("double").alias("import_eur"),
        )
    )

    def price(eur: str, kwh: str):
        return F.when(F.col(kwh) != 0, F.col(eur) / F.col(kwh) * F.lit(1000.0))

    return sums.select(
        "report_id", "month", "export_kwh", "export_eur", price("export_eur", "export_kwh").alias("export_price"),
        "import_kwh", "import_eur", price("import_eur", "import_kwh").alias("import_price"),
    )


def spot_coverage_gaps(gaps: DataFrame, lines: DataFrame, reports: DataFrame, zone: str) -> DataFrame:
    """Hours without a price (`gaps`, a stored table), with the number of accepted readings each leaves unvalued.

    One pass over the raw lines counts them per report, month and gap, which is what both the validation of
    the reports and the result need; rejected reports are dropped afterwards, from these counts.
    """
    from solarledger.operators.metering import TYPE_SUFFIX, accepted_ids, parse_lines, report_status, stats_aggregates
    from solarledger.sources.storage import materialize

    hours = broadcast_within(gaps.select("ts", F.col("ts").alias("gap")), gaps.count())
    gap = F.when(F.col("energy_type").isin("P+", "P-"), F.col("gap")).alias("gap")
    counts = ["lines", "bad_ts", "bad_num", *[f"n_{s}" for s in TYPE_SUFFIX.values()]]
    counted = materialize(
        parse_lines(lines, zone).join(hours, "ts", "left").groupBy("report_id", "month", gap).agg(*stats_aggregates())
        .select("report_id", "month", "gap", *counts), "gap_readings")
    months = counted.groupBy("report_id", "month").agg(*[F.sum(c).alias(c) for c in counts])
    unvalued = (
        counted.where(F.col("gap").isNotNull())
        .join(accepted_ids(report_status(reports, months)), "report_id", "left_semi")
        .groupBy(F.col("gap").alias("ts")).agg(F.sum("lines").alias("readings"))
    )
    return gaps.join(unvalued, "ts", "left").select(
        "ts", F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"))
