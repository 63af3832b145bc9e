"""Streaming net billing: monthly spot settlement kept current as readings and prices arrive.

Catalogue rows, meter lines and price-file lines are read as three streams and
unioned into one, so each micro-batch sees all three kinds together and
applies them in a fixed order:

1. catalogue rows are appended;
2. the first valid price line of each hour is kept, in load order and not in order
   of arrival: a file loaded earlier that arrives later still sets the price;
3. meter lines are parsed once into per-hour energy (all types), from which the
   per-month statistics are re-aggregated; the hourly parts are partitioned by
   month, so revaluing earlier hours reads only the months of the new prices;
4. value deltas are stored: the batch's new hours of energy at the current
   prices, plus the earlier hours of energy at each changed price, less their
   value at the price it replaces.

Every 16 batches the parts stored so far are merged, hour by hour and month by month, so that
many small batches don't leave many small files to read.

So the sum of the deltas is exactly the value of all readings at the current prices.  Monthly
energy per hour is an exact decimal sum, so valuing the sum equals summing
the values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger import ZONE
from solarledger.functions.joins import spread
from solarledger.functions.timeparse import month_start
from solarledger.operators import metering, settlement
from solarledger.operators.metering import KWH_UNITS
from solarledger.operators.spot import valid_spot_lines
from solarledger.streaming.common import batch_key, merge_batches, read_parts, run_until_caught_up, start_foreach, \
    stream_table, write_batch
from solarledger.streaming.meter_ingest import STATS_SCHEMA
from solarledger.tables import INPUT_SCHEMAS

HOURLY_SCHEMA = ("report_id BIGINT, ts TIMESTAMP_NTZ, energy_type STRING, rows BIGINT, bad_num BIGINT, units BIGINT, "
                 "month DATE")
PRICES_SCHEMA = "ts TIMESTAMP_NTZ, loaded_at TIMESTAMP, file_path STRING, line_no INT, price DECIMAL(12,4)"
VALUES_SCHEMA = "report_id BIGINT, month DATE, v_in DECIMAL(38,12), v_out DECIMAL(38,12), priced_rows BIGINT"

_LINE = ["report_id", "line_no", "object_no", "ts_text", "energy_type", "kwh_text", "power_text"]
_REPORT = ["report_id", "owner_id", "uploaded_at", "path", "description"]
_PRICE = ["file_path", "loaded_at", "line_no", "date_text", "price_text"]


def first_prices(lines: DataFrame) -> DataFrame:
    """The price line of each hour that comes first in load order."""
    first = F.min(F.struct("loaded_at", "file_path", "line_no", "price")).alias("first")
    return lines.groupBy("ts").agg(first).select("ts", "first.*")


def price_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per hour whose price is new or another one: the price now, and the replaced one with `undone` true."""
    old = before.select("ts", F.col("price").alias("old_price"))
    changed = now.join(old, "ts", "left").where(~F.col("price").eqNullSafe(F.col("old_price")))
    steps = F.array(F.struct("price", F.lit(False).alias("undone")),
                    F.struct(F.col("old_price").alias("price"), F.lit(True).alias("undone")))
    return changed.select("ts", F.inline(steps)).where(F.col("price").isNotNull())


def _value(hourly: DataFrame, prices: DataFrame) -> DataFrame:
    """Exact import and export value of hourly energy at the given prices, per report and month.

    Values and rows at a price marked `undone` are subtracted.
    """
    is_in, is_out = F.col("energy_type") == "P+", F.col("energy_type") == "P-"
    # Narrow exact factors keep the product within 38 digits at full scale (11 decimals):
    # kWh as DECIMAL(21,4) times EUR per kWh as DECIMAL(16,7).  A wider operand would make
    # Spark drop decimals from the product.
    kwh = F.col("units").cast("decimal(16,0)") * F.lit(Decimal("0.0001"))
    per_kwh = F.col("price") * F.lit(Decimal("0.001"))
    # Joining on the month as well lets a month-partitioned hourly table be pruned to
    # the months the prices fall in.
    keyed = prices.select("ts", "price", "undone").withColumn("month", month_start(F.col("ts")))
    valued = (
        hourly.where(F.col("energy_type").isin("P+", "P-") & F.col("ts").isNotNull())
        .join(keyed, ["month", "ts"], "inner")
        .withColumn("v", F.when(F.col("undone"), -(kwh * per_kwh)).otherwise(kwh * per_kwh))
    )
    return valued.groupBy("report_id", "month").agg(
        F.sum(F.when(is_in, F.col("v"))).cast("decimal(38,12)").alias("v_in"),
        F.sum(F.when(is_out, F.col("v"))).cast("decimal(38,12)").alias("v_out"),
        F.sum(F.when(F.col("undone"), -F.col("rows")).otherwise(F.col("rows"))).alias("priced_rows"),
    )


def hourly_energy(lines: DataFrame, zone: str) -> DataFrame:
    """Per (report, wall-clock hour, energy type): line count, malformed numbers and kWh units.

    Lines are parsed once; a NULL hour collects lines whose stamp does not parse.
    """
    parsed = metering.parse_lines(lines, zone)
    units = (F.col("kwh") * F.lit(KWH_UNITS)).cast("bigint")
    return parsed.groupBy("report_id", "ts", "energy_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("number_ok")).alias("bad_num"),
        F.sum(units).alias("units"),
    ).withColumn("month", month_start(F.col("ts")))


def stats_from_hourly(hourly: DataFrame) -> DataFrame:
    """The month statistics of month_stats, re-aggregated from hourly_energy."""
    aggs = [
        F.sum("rows").alias("lines"),
        F.sum(F.when(F.col("ts").isNull(), F.col("rows")).otherwise(0)).alias("bad_ts"),
        F.sum("bad_num").alias("bad_num"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    ]
    for t, suffix in metering.TYPE_SUFFIX.items():
        is_t = F.col("energy_type") == F.lit(t)
        aggs.append(F.sum(F.when(is_t, F.col("rows")).otherwise(0)).alias(f"n_{suffix}"))
        aggs.append(F.sum(F.when(is_t, F.col("units"))).alias(f"u_{suffix}"))
    return metering.finish_stats(hourly.groupBy("report_id", "month").agg(*aggs))


def _sums(parts: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])


def merged_hourly(parts: DataFrame) -> DataFrame:
    return _sums(parts, ["report_id", "ts", "energy_type", "month"], "rows", "bad_num", "units")


def merged_values(parts: DataFrame) -> DataFrame:
    return _sums(parts, ["report_id", "month"], "v_in", "v_out", "priced_rows")


def merged_stats(parts: DataFrame) -> DataFrame:
    sums = [c for c in metering.STATS_COLUMNS if c not in ("report_id", "month", "min_ts", "max_ts")]
    return parts.groupBy("report_id", "month").agg(
        *[F.sum(c).alias(c) for c in sums], F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"))


def merge_earlier_batches(spark: SparkSession, work_dir: str, batch_id: int) -> None:
    merge_batches(spark, f"{work_dir}/catalogue", INPUT_SCHEMAS["meter_reports"], batch_id, lambda parts: parts)
    merge_batches(spark, f"{work_dir}/prices", PRICES_SCHEMA, batch_id, first_prices)
    merge_batches(spark, f"{work_dir}/hourly", HOURLY_SCHEMA, batch_id, merged_hourly, partition_by=["month"])
    merge_batches(spark, f"{work_dir}/stats", STATS_SCHEMA, batch_id, merged_stats)
    merge_batches(spark, f"{work_dir}/values", VALUES_SCHEMA, batch_id, merged_values)


def process_batch(spark: SparkSession, df: DataFrame, batch_id: int, work_dir: str, zone: str) -> None:
    key = batch_key(batch_id)
    merge_earlier_batches(spark, work_dir, batch_id)
    df = spread(df).persist()
    try:
        write_batch(df.where(F.col("kind") == "report").select(*_REPORT), f"{work_dir}/catalogue", batch_id)
        arrived = valid_spot_lines(df.where(F.col("kind") == "price").select(*_PRICE))
        write_batch(first_prices(arrived), f"{work_dir}/prices", batch_id)
        lines = df.where(F.col("kind") == "line").select(*_LINE)
        write_batch(hourly_energy(lines, zone), f"{work_dir}/hourly", batch_id, partition_by=["month"])
        parts = read_parts(spark, f"{work_dir}/hourly", HOURLY_SCHEMA)
        this_hourly = parts.where(F.col("batch") == key).drop("batch")
        write_batch(stats_from_hourly(this_hourly), f"{work_dir}/stats", batch_id)
        known = read_parts(spark, f"{work_dir}/prices", PRICES_SCHEMA).where(F.col("batch") <= key)
        prices = first_prices(known)
        deltas = _value(this_hourly, prices.withColumn("undone", F.lit(False)))
        changes = price_changes(first_prices(known.where(F.col("batch") < key)), prices)
        # The months of changed prices are few (bounded by the period the price files
        # cover), so they prune the month partitions of the earlier hourly parts.
        months = [r.month for r in changes.select(month_start(F.col("ts")).alias("month")).distinct().collect()]
        if months:
            earlier_hourly = parts.where((F.col("batch") < key) & F.col("month").isin(months)).drop("batch")
            deltas = deltas.unionByName(_value(earlier_hourly, changes))
        write_batch(deltas, f"{work_dir}/values", batch_id)
    finally:
        df.unpersist()


def start_net_billing_stream(spark: SparkSession, paths: dict[str, str], work_dir: str, zone: str = ZONE,
                             max_files_per_trigger: int | None = None):
    def tagged(name: str, kind: str) -> DataFrame:
        return stream_table(spark, paths[name], INPUT_SCHEMAS[name], max_files_per_trigger).withColumn(
            "kind", F.lit(kind))

    merged = (
        tagged("meter_lines", "line")
        .unionByName(tagged("meter_reports", "report"), allowMissingColumns=True)
        .unionByName(tagged("price_files", "price"), allowMissingColumns=True)
    )
    return start_foreach(merged, lambda df, bid: process_batch(spark, df, bid, work_dir, zone),
                         f"{work_dir}/checkpoints/merged")


def current_net_billing(spark: SparkSession, work_dir: str) -> DataFrame:
    """The statement of net_billing over everything processed so far."""
    stats = merged_stats(read_parts(spark, f"{work_dir}/stats", STATS_SCHEMA))
    catalogue = read_parts(spark, f"{work_dir}/catalogue", INPUT_SCHEMAS["meter_reports"]).drop("batch")
    status = metering.report_status(catalogue, stats)
    accepted = metering.accepted_ids(status)
    series = first_prices(read_parts(spark, f"{work_dir}/prices", PRICES_SCHEMA)).select("ts", "price", "file_path")
    accepted_stats = stats.where(F.col("month").isNotNull()).join(accepted, "report_id", "left_semi")
    coverage = settlement.report_coverage(accepted_stats, series)
    values = merged_values(read_parts(spark, f"{work_dir}/values", VALUES_SCHEMA))
    active = accepted_stats.select(
        "report_id", "month", (F.col("n_p_plus") + F.col("n_p_minus")).alias("active_rows")
    ).where(F.col("active_rows") > 0)
    monthly = active.join(values, ["report_id", "month"], "left").select(
        "report_id", "month", "v_in", "v_out",
        (F.col("active_rows") - F.coalesce(F.col("priced_rows"), F.lit(0))).alias("unpriced_rows"),
    )
    return settlement.net_billing_statement(monthly, coverage, series)


def run_net_billing(spark: SparkSession, base_dir: str | None, work_dir: str, zone: str = ZONE,
                    max_files_per_trigger: int | None = None, paths: dict[str, str] | None = None) -> DataFrame:
    """Process all reports, lines and prices available now and return the current statement."""
    names = ("meter_lines", "meter_reports", "price_files")
    paths = paths or {n: f"{base_dir}/{n}.parquet" for n in names}
    run_until_caught_up([start_net_billing_stream(spark, paths, work_dir, zone, max_files_per_trigger)])
    return current_net_billing(spark, work_dir)
