"""A batch of raw tables and the shared intermediate DataFrames derived from it.

Every query of the library is a projection of these intermediates, so queries
composed in one session share the same logical sub-plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger import ZONE
from solarledger.functions.timeparse import as_instant
from solarledger.sources.storage import materialize
from solarledger.operators import billing, metering, settlement, spot, tariffs
from solarledger.tables import Inputs


class Batch:
    """Raw tables under `base_dir` plus lazily built intermediates.

    `now` is the instant stamped on new tariff snapshots.  By default it is the
    latest upload instant of the catalogue, so reruns over the same input give
    the same tables.
    """

    def __init__(self, spark: SparkSession, base_dir: str, zone: str = ZONE, now=None):
        self.spark = spark
        self.inputs = Inputs(spark, base_dir)
        self.zone = zone
        self._now = now

    # -- bounds used for broadcast decisions (cheap Parquet footer counts)
    @cached_property
    def report_bound(self) -> int:
        return self.inputs.rows("meter_reports")

    @cached_property
    def series_bound(self) -> int:
        return self.series.count()

    @property
    def now(self) -> Column:
        if self._now is not None:
            return as_instant(self._now)
        return self.inputs.meter_reports.select(F.max("uploaded_at")).scalar()

    # -- meter reports
    @cached_property
    def lines(self) -> DataFrame:
        """The meter lines to validate and to take readings from: the raw ones, unless a job has stored them typed."""
        return self.inputs.meter_lines

    def store_typed_lines(self) -> None:
        """Parse the meter lines once, for all steps that follow."""
        self.lines = materialize(metering.typed_lines(self.lines, self.zone), "typed_lines")

    @cached_property
    def stats(self) -> DataFrame:
        """Per (report, month) line statistics, written once to the shared working folder.

        Validation, monthly totals and coverage all read this small aggregate, so
        the meter lines are scanned once for all of them.
        """
        return materialize(metering.month_stats(self.lines, self.zone), "month_stats")

    @cached_property
    def status(self) -> DataFrame:
        return metering.report_status(self.inputs.meter_reports, self.stats)

    @cached_property
    def accepted(self) -> DataFrame:
        return metering.accepted_ids(self.status)

    @cached_property
    def readings(self) -> DataFrame:
        return metering.normalize_readings(self.lines, self.status, self.zone, self.report_bound)

    @cached_property
    def monthly_base(self) -> DataFrame:
        return metering.monthly_energy(self.stats, self.status, self.report_bound)

    @cached_property
    def generation(self) -> DataFrame:
        return metering.classify_generation_entries(self.inputs.generation_entries, self.monthly_base)

    @cached_property
    def monthly(self) -> DataFrame:
        return metering.apply_generation_updates(self.monthly_base, self.generation)

    @cached_property
    def totals(self) -> DataFrame:
        return metering.report_totals(self.monthly)

    # -- tariffs
    @cached_property
    def snapshots(self) -> DataFrame:
        return tariffs.assign_default_tariff(self.accepted, self.inputs.default_tariffs, self.now)

    @cached_property
    def edits(self) -> DataFrame:
        return tariffs.validate_tariff_edits(self.inputs.tariff_edits, self.accepted)

    @cached_property
    def report_tariffs(self) -> DataFrame:
        return tariffs.update_report_tariffs(self.snapshots, self.edits)

    @cached_property
    def tariff_review(self) -> DataFrame:
        return tariffs.review_tariff_changes(self.inputs.default_tariffs, self.inputs.tariff_changes)

    @cached_property
    def maintained_tariffs(self) -> DataFrame:
        return tariffs.maintain_default_tariffs(self.inputs.default_tariffs, self.tariff_review)

    # -- plans
    @cached_property
    def plan_rows(self) -> DataFrame:
        """Totals joined with tariffs, with profile, balances and warnings as columns."""
        joined = billing.plan_inputs(self.totals, self.report_tariffs)
        return billing.with_input_warnings(billing.with_plan_balances(metering.with_consumption_profile(joined)))

    @cached_property
    def balances(self) -> DataFrame:
        return self.plan_rows.select(*billing.BALANCE_COLUMNS)

    # -- spot prices
    @cached_property
    def spot_lines(self) -> DataFrame:
        return spot.read_spot_lines(self.inputs.price_files)

    @cached_property
    def valid_spot(self) -> DataFrame:
        return spot.valid_spot_lines(self.inputs.price_files)

    @cached_property
    def series(self) -> DataFrame:
        """The hourly price series, written once to the shared working folder.

        It has one row per hour however many price files there are, so its row count tells whether
        it can be broadcast to the meter lines.
        """
        return materialize(spot.refresh_spot_prices(self.valid_spot), "spot_series")

    @cached_property
    def priced(self) -> DataFrame:
        return settlement.priced_readings(self.readings, self.series, self.series_bound)

    @cached_property
    def settled(self) -> DataFrame:
        """Month statistics with spot values, from one pass over the lines (see month_settlement)."""
        return materialize(
            settlement.month_settlement(self.lines, self.series, self.series_bound, self.zone), "settled")

    @cached_property
    def settled_accepted(self) -> DataFrame:
        return metering.accepted_ids(metering.report_status(self.inputs.meter_reports, self.settled))

    @cached_property
    def coverage(self) -> DataFrame:
        accepted_stats = self.settled.where(F.col("month").isNotNull()).join(
            self.settled_accepted, "report_id", "left_semi")
        return settlement.report_coverage(accepted_stats, self.series)

    @cached_property
    def net_billing(self) -> DataFrame:
        months = settlement.settled_months(self.settled, self.settled_accepted)
        return settlement.net_billing_statement(months, self.coverage, self.series)
