"""Ready-made queries over a folder of raw tables: each takes (spark, base_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Queries that store
tables write them under a fresh folder in the cluster's shared working folder
(spark.checkpoint.dir) and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.batch import Batch
from solarledger.functions.joins import broadcast_within
from solarledger.operators import billing, metering, plants, reports, settlement, spot, tariffs
from solarledger.operators.estimate import estimate_missing_generation as _estimate
from solarledger.sources.storage import materialize, new_run_dir

# ---------------------------------------------------------------------------
# Reports and readings


def validate_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).status


def normalize_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).readings


def monthly_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).monthly_base


def register_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.register_reports(Batch(spark, base_dir).inputs.meter_reports)


def list_reports(spark: SparkSession, base_dir: str, page_size: int = 4) -> DataFrame:
    b = Batch(spark, base_dir)
    return reports.list_reports(b.inputs.meter_reports, b.accepted, page_size)


def monthly_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    return reports.monthly_statement(b.inputs.meter_reports, b.monthly)


def fleet_monthly_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metering.fleet_monthly_energy(Batch(spark, base_dir).monthly)


def repeated_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    stats = metering.month_stats(b.inputs.meter_lines, b.zone, fingerprint=True)
    stats = materialize(stats, "fingerprinted_stats")
    accepted = metering.accepted_ids(metering.report_status(b.inputs.meter_reports, stats))
    prints = stats.where(F.col("month").isNotNull()).select(
        "report_id", F.col("lines").alias("n"), *metering.FINGERPRINT)
    return reports.repeated_uploads(prints, b.inputs.meter_reports, accepted)


def partial_months(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    return metering.partial_months(b.monthly_base, b.readings, b.zone)


def uncatalogued_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    return reports.uncatalogued_lines(b.inputs.meter_lines, b.inputs.meter_reports, b.report_bound)


def report_line_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    return metering.report_line_anomalies(b.inputs.meter_lines, b.inputs.meter_reports, b.zone)


def approx_hourly_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return metering.approx_hourly_quantiles(Batch(spark, base_dir).readings)


def estimate_missing_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    return _estimate(b.monthly, b.generation)


def detach_closed_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.maintenance import publish_detached_owners

    b = Batch(spark, base_dir)
    return publish_detached_owners(b, new_run_dir(spark, "detach_closed_owners"))


def delete_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.maintenance import publish_deletions

    b = Batch(spark, base_dir)
    return publish_deletions(b, new_run_dir(spark, "delete_reports"))


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.maintenance import publish_quarantine

    b = Batch(spark, base_dir)
    return publish_quarantine(b, new_run_dir(spark, "quarantined_lines"))


def ingest_meter_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.ingest import ingest_batch

    b = Batch(spark, base_dir)
    return ingest_batch(b, new_run_dir(spark, "ingest_meter_reports"))


def ingest_uploaded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.ingest import ingest_files

    return ingest_files(Batch(spark, base_dir), new_run_dir(spark, "ingest_uploaded_files"))


def nightly_update(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.nightly import nightly_update as update

    return update(Batch(spark, base_dir), new_run_dir(spark, "nightly_update"), version="1")


def site_energy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    accepted = b.inputs.meter_reports.join(b.accepted, "report_id", "left_semi")
    return metering.site_energy_history(b.inputs.meter_lines, accepted, b.report_bound)


def apply_generation_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.maintenance import publish_generation

    b = Batch(spark, base_dir)
    return publish_generation(b, new_run_dir(spark, "apply_generation_updates"))


# ---------------------------------------------------------------------------
# Tariffs


def latest_default_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    return tariffs.latest_default_tariff(Batch(spark, base_dir).inputs.default_tariffs)


def assign_default_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).snapshots


def validate_tariff_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).edits.select("edit_id", "report_id", "valid", "reason")


def update_report_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.maintenance import publish_report_tariffs

    b = Batch(spark, base_dir)
    return publish_report_tariffs(b, new_run_dir(spark, "update_report_tariffs"))


def validate_default_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tariffs.validate_default_tariffs(Batch(spark, base_dir).inputs.tariff_changes)


def maintain_default_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.maintenance import publish_default_tariffs

    b = Batch(spark, base_dir)
    return publish_default_tariffs(b, new_run_dir(spark, "maintain_default_tariffs"))


def tariff_history_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    accepted = b.inputs.meter_reports.join(b.accepted, "report_id", "left_semi")
    copied = tariffs.tariff_version_at(accepted, b.inputs.tariff_history, b.inputs.rows("tariff_history"))
    return billing.tariff_history_impact(
        b.inputs.tariff_history, copied, metering.report_totals(b.monthly_base), b.edits.where("valid"))


# ---------------------------------------------------------------------------
# Plan comparison


def report_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).totals


def consumption_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return metering.with_consumption_profile(Batch(spark, base_dir).totals).select(*metering.PROFILE_COLUMNS)


def plan_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).balances


def compare_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).plan_rows.select(
        "report_id", "total_p_plus", "total_p_minus", "total_pv_generated", "month_count",
        "direct_consumption_percent", "balance_first", "balance_second", "balance_third", "best_plan",
        "no_plant_power", "no_generation",
    )


def plan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.plan_table(Batch(spark, base_dir).balances)


def input_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).plan_rows.select("report_id", "no_plant_power", "no_generation")


def best_plan_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.best_plan_counts(Batch(spark, base_dir).balances)


def owner_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    return reports.owner_summary(b.inputs.meter_reports, b.status, b.totals, b.balances)


def reprice_with_latest_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-cost every report under the latest tariff of the maintained catalogue, keeping its plant power."""
    b = Batch(spark, base_dir)
    latest = tariffs.latest_default_tariff(b.maintained_tariffs).select(
        F.struct(*tariffs.TARIFF_COLUMNS)).scalar()
    terms = []
    for t in ("price_kwh", "price_kw", "price_percent", "supplier_price", "sell_price"):
        zero = F.lit(0).cast("int" if t == "price_percent" else "double")
        terms.append(F.when(latest.isNull(), zero).otherwise(latest[t]).alias(t))
    own = b.report_tariffs.select("report_id", "plant_power")
    inputs = billing.plan_inputs(b.totals, own).select("*", *terms)
    repriced = billing.with_plan_balances(inputs).select(
        "report_id", "balance_first", "balance_second", "balance_third", "best_plan")
    snap = b.balances.select("report_id", F.col("best_plan").alias("snapshot_best_plan"))
    return repriced.join(snap, "report_id", "inner").withColumn(
        "changed", F.col("best_plan") != F.col("snapshot_best_plan"))


# ---------------------------------------------------------------------------
# Net billing


def hourly_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlement.hourly_values(Batch(spark, base_dir).priced)


def report_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).coverage


def net_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).net_billing


def negative_price_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    return settlement.negative_price_exposure(b.priced, b.accepted)


def export_capture_price(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    return settlement.capture_prices_from_settlement(b.settled, b.settled_accepted)


def spot_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    gaps = materialize(spot.spot_gaps(b.series, b.zone), "spot_gaps")
    return settlement.spot_coverage_gaps(gaps, b.inputs.meter_lines, b.inputs.meter_reports, b.zone)


def net_billing_vs_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spot settlement of each report beside its cheapest net-metering plan balance."""
    from solarledger.functions.rounding import r2

    b = Batch(spark, base_dir)
    plans = b.balances.select(
        "report_id", "best_plan",
        F.least("balance_first", "balance_second", "balance_third").alias("best_balance"))
    totals = b.net_billing.where(F.col("month").isNull()).select(
        "report_id", F.col("total_balance").alias("net_balance"), "unpriced_rows")
    diff = r2(F.col("net_balance") - F.col("best_balance"))
    return (
        plans.join(totals, "report_id", "inner")
        .withColumn("difference", diff)
        .withColumn(
            "cheaper",
            F.when(F.col("best_balance").isNull(), F.lit(None).cast("string"))
            .when(F.col("difference") < 0, F.lit("net_billing"))
            .when(F.col("difference") > 0, F.lit("plan"))
            .otherwise(F.lit("equal")),
        )
        .select("report_id", "best_plan", "best_balance", "net_balance", "unpriced_rows", "difference", "cheaper")
    )


def owner_monthly_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    # One pass over the lines serves validation, months, settlement and the search for repeated uploads.
    settled = settlement.month_settlement(b.inputs.meter_lines, b.series, b.series_bound, b.zone, fingerprint=True)
    b.stats = b.settled = materialize(settled, "owner_months")
    prints = b.stats.where(F.col("month").isNotNull()).select("report_id", F.col("lines").alias("n"), *metering.FINGERPRINT)
    copies = reports.repeated_uploads(prints, b.inputs.meter_reports, b.accepted)
    return billing.owner_monthly_dashboard(
        b.inputs.meter_reports, copies, b.monthly_base, b.net_billing, b.report_tariffs)


# ---------------------------------------------------------------------------
# Plants


def simulate_battery(spark: SparkSession, base_dir: str) -> DataFrame:
    return plants.simulate_battery(Batch(spark, base_dir).priced)


def find_plant_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = materialize(plants.daily_export(Batch(spark, base_dir).readings), "daily_export")
    return plants.find_plant_outages(daily)


# ---------------------------------------------------------------------------
# Spot prices


def read_spot_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return Batch(spark, base_dir).spot_lines.select("file_path", "line_no", "ts", "price", "valid", "reason")


def dedupe_spot_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return spot.dedupe_spot_prices(Batch(spark, base_dir).valid_spot)


def refresh_spot_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.spot_store import refresh_store

    b = Batch(spark, base_dir)
    series, _ = refresh_store(spark, b.inputs.price_files, new_run_dir(spark, "refresh_spot_prices"))
    return series


def spot_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    return spot.spot_load_summary(b.inputs.price_files, b.spot_lines, b.series)


def spot_price_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spot.spot_price_conflicts(Batch(spark, base_dir).valid_spot)


def spot_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return spot.spot_monthly_summary(Batch(spark, base_dir).series)


def new_spot_prices(spark: SparkSession, base_dir: str, file_path: str | None = None) -> DataFrame:
    b = Batch(spark, base_dir)
    target = file_path if file_path is not None else spot.last_loaded_file(b.inputs.price_files)
    return spot.new_spot_prices(b.valid_spot, target)


def export_spot_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.sources.price_csv import write_spot_csv

    b = Batch(spark, base_dir)
    return write_spot_csv(b.series, new_run_dir(spark, "export_spot_csv"))


def extract_spot_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return spot.extract_spot_prices(Batch(spark, base_dir).inputs.price_pages)


def date_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return spot.date_spine(Batch(spark, base_dir).inputs.fetch_ranges)


def build_spot_series(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.plans.spot_store import publish_page_series

    b = Batch(spark, base_dir)
    return publish_page_series(b, new_run_dir(spark, "build_spot_series"))


def page_vs_file_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Batch(spark, base_dir)
    pages = spot.build_spot_series(b.inputs.price_pages, b.inputs.fetch_ranges)
    return spot.page_vs_file_prices(pages, b.series)


# ---------------------------------------------------------------------------
# Streams (run to completion over the whole tables, then read back)


def stream_meter_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.streaming.meter_ingest import run_meter_ingest

    return run_meter_ingest(spark, base_dir, new_run_dir(spark, "stream_meter_ingest"))


def stream_spot_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.streaming.spot_refresh import run_spot_refresh

    return run_spot_refresh(spark, base_dir, new_run_dir(spark, "stream_spot_refresh"))


def stream_net_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.streaming.net_billing import run_net_billing

    return run_net_billing(spark, base_dir, new_run_dir(spark, "stream_net_billing"))


def stream_generation_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    from solarledger.streaming.generation_updates import run_generation_updates

    return run_generation_updates(spark, base_dir, new_run_dir(spark, "stream_generation_updates"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "DataFrame", "SparkSession", "F", "Batch", "broadcast_within", "billing", "metering", "plants", "reports",
    "settlement", "spot", "tariffs", "new_run_dir", "annotations"}]
