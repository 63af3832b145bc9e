"""What a plant's owner can act on: a home battery's use, and days on which the plant stood still."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarledger.functions.ranking import median_in_group
from solarledger.functions.rounding import r2
from solarledger.operators.metering import KWH_UNITS

# Sizes of common home batteries, in kWh.
BATTERY_SIZES = (5, 10, 20)


def _units(quantity: str) -> Column:
    """An exact quantity with four decimals as a whole number."""
    return (F.col(quantity) * F.lit(KWH_UNITS)).cast("bigint")


def _battery_hour(state: Column, hour: Column) -> Column:
    """The battery after one more hour: it first takes in the export it has room for, then covers import."""
    taken = F.least(hour["exp"], state["capacity"] - state["charge"])
    given = F.least(hour["imp"], state["charge"] + taken)
    saved = F.coalesce((given - taken) * hour["price"], F.lit(0))
    return F.struct(
        state["capacity"].alias("capacity"),
        (state["charge"] + taken - given).alias("charge"),
        (state["stored"] + taken).alias("stored"),
        (state["used"] + given).alias("used"),
        (state["saved"] + saved).cast("decimal(38,0)").alias("saved"),
    )


def simulate_battery(priced: DataFrame, sizes: Sequence[int] = BATTERY_SIZES) -> DataFrame:
    """Per report and battery size: energy stored and used, what the grid still carries, and the money saved.

    `priced` holds import and export readings with the price of their hour.  The battery starts empty and has no
    losses or power limits.  An hour's repeated lines are summed first, and a negative sum counts as 0.  A charge
    depends on all hours before, so the hours of a report meet in one row: their number is bounded by the calendar,
    not by the lines.  Energy kept is worth the price when it is used less the price when it was stored.
    """
    is_in, is_out = F.col("energy_type") == "P+", F.col("energy_type") == "P-"
    hours = priced.groupBy("report_id", "ts").agg(
        F.greatest(F.lit(0), F.sum(F.when(is_in, _units("kwh")))).alias("imp"),
        F.greatest(F.lit(0), F.sum(F.when(is_out, _units("kwh")))).alias("exp"),
        F.max(_units("price")).alias("price"),
    )
    hour = F.struct("ts", "imp", "exp", "price")
    reports = hours.groupBy("report_id").agg(
        F.array_sort(F.collect_list(hour)).alias("hours"), F.sum("imp").alias("imp"), F.sum("exp").alias("exp"))
    zero = F.lit(0).cast("bigint")
    empty = F.struct((F.col("capacity_kwh") * F.lit(KWH_UNITS)).cast("bigint").alias("capacity"), zero.alias("charge"),
                     zero.alias("stored"), zero.alias("used"), F.lit(0).cast("decimal(38,0)").alias("saved"))
    end = reports.withColumn("capacity_kwh", F.explode(F.array(*[F.lit(s) for s in sizes]))).select(
        "report_id", "capacity_kwh", "imp", "exp", F.aggregate("hours", empty, _battery_hour).alias("end"))

    def kwh(units: Column) -> Column:
        return units.cast("double") / F.lit(float(KWH_UNITS))

    return end.select(
        "report_id", "capacity_kwh",
        kwh(F.col("end.stored")).alias("stored_kwh"), kwh(F.col("end.used")).alias("used_kwh"),
        kwh(F.col("imp") - F.col("end.used")).alias("import_kwh"),
        kwh(F.col("exp") - F.col("end.stored")).alias("export_kwh"),
        # Both factors carry four decimals, and prices are per 1000 kWh.
        r2(F.col("end.saved").cast("double") / F.lit(KWH_UNITS * KWH_UNITS * 1000.0)).alias("saving_eur"),
    )


def daily_export(readings: DataFrame) -> DataFrame:
    """Exported kWh per report and day; days without a quantity have no row."""
    return (
        readings.where((F.col("energy_type") == "P-") & F.col("kwh").isNotNull())
        .groupBy("report_id", F.to_date("ts").alias("day"))
        .agg((F.sum(_units("kwh")).cast("double") / F.lit(float(KWH_UNITS))).alias("export"))
    )


def find_plant_outages(daily: DataFrame, low: float = 0.1, normal: float = 0.5) -> DataFrame:
    """Unbroken runs of days on which a plant exported next to nothing while the others exported normally.

    A plant's level on a day is its export over its own mean; the fleet's level is the median of all plants with
    that day.  Weather lowers both, a fault only the plant's: below `low` against at least `normal` is an outage.
    Plants whose mean export isn't above 0 are left out.  `daily` is read several times, so pass a stored table.
    """
    means = daily.groupBy("report_id").agg(
        (F.sum(F.col("export").cast("decimal(28,4)")).cast("double") / F.count(F.lit(1))).alias("mean"))
    levels = daily.join(means.where(F.col("mean") > 0), "report_id").withColumn("level", F.col("export") / F.col("mean"))
    fleet = median_in_group(levels, ["day"], "level", bucket_width=0.001).withColumnRenamed("median", "fleet")
    out = levels.where(F.col("level") < low).join(fleet.where(F.col("fleet") >= normal), "day")
    by_day = Window.partitionBy("report_id").orderBy("day")  # one row per calendar day at most
    return (
        out.withColumn("run", F.date_sub("day", F.row_number().over(by_day)))
        .groupBy("report_id", "run")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"),
             F.sum(F.col("mean") * F.col("fleet") - F.col("export")).alias("lost_kwh"))
        .drop("run")
    )
