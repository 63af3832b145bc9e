"""Meter reports: validation, typed readings, monthly totals and per-report profiles.

A meter report is one uploaded hourly file; its lines carry a timestamp with an
offset, an energy type (P+ import, P- export, Q+/Q- reactive) and a quantity.
Reports are accepted or rejected as a whole.

All per-report work is expressed as aggregations with map-side partial
aggregation, so a report holding a large share of all lines is combined inside
every scan task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarledger import ENERGY_TYPES, ZONE
from solarledger.functions.joins import broadcast_within, in_small_tasks, spread
from solarledger.functions.ranking import prior_max_in_group
from solarledger.functions.rounding import whole_kwh
from solarledger.functions.text import is_plain_decimal, plain_decimal, strip_ws
from solarledger.functions.timeparse import meter_instant, meter_wall_clock, month_start

# Column-name suffixes of the four energy types.
TYPE_SUFFIX = {"P+": "p_plus", "P-": "p_minus", "Q+": "q_plus", "Q-": "q_minus"}

# Scale of the kWh quantities (four decimal places).
KWH_UNITS = 10000

STATS_COLUMNS = (
    "report_id", "month", "lines", "bad_ts", "bad_num", "min_ts", "max_ts",
    "n_p_plus", "kwh_p_plus", "n_p_minus", "kwh_p_minus", "n_q_plus", "kwh_q_plus", "n_q_minus", "kwh_q_minus",
)

TYPED_COLUMNS = ("report_id", "line_no", "ts", "energy_type", "kwh", "power_kw", "number_ok")

# Reasons a whole report is refused, in the order they are checked.
REPORT_REASONS = ("empty", "bad_timestamp", "bad_number", "missing_energy_type")


def parse_lines(lines: DataFrame, zone: str = ZONE, has_ts: bool = False, spread_input: bool = True) -> DataFrame:
    """Add typed columns to raw meter lines: ts, kwh, power_kw, month and validity flags.

    With `has_ts` the lines already carry their parsed `ts` column.  Unless
    `spread_input` is false, raw lines that arrive in too few tasks are spread
    over all cores first (see functions.joins.spread).  Lines that `typed_lines`
    parsed before only get the columns that follow from theirs.
    """
    from_ts = {"ts_ok": F.col("ts").isNotNull(), "month": month_start(F.col("ts"))}
    if "number_ok" in lines.columns:
        return lines.withColumns(from_ts)
    lines = spread(lines) if spread_input and not has_ts else lines
    kwh_t, power_t, kwh_plain = F.col("__kwh"), F.col("__power"), F.col("__kwh_plain")
    ts = F.col("ts") if has_ts else meter_wall_clock(F.col("ts_text"), zone)
    kwh_ok = kwh_t.isNull() | (kwh_t == "") | kwh_plain
    power_ok = F.coalesce(is_plain_decimal(power_t), F.lit(False))
    return (
        # Trimmed texts and the pattern check are columns of their own, so that each is worked out once per line.
        lines.withColumns({"ts": ts, "__kwh": strip_ws("kwh_text"), "__power": strip_ws("power_text")})
        .withColumn("__kwh_plain", is_plain_decimal(kwh_t))
        .withColumn("kwh", F.when(kwh_plain, kwh_t.try_cast("decimal(14,4)")))
        .withColumn("power_kw", F.when(power_ok, F.substring_index(power_t, ".", 1).try_cast("int")))
        .withColumn("number_ok", F.coalesce(kwh_ok, F.lit(False)) & power_ok)
        .withColumns(from_ts)
        .drop("__kwh", "__power", "__kwh_plain")
    )


def typed_lines(lines: DataFrame, zone: str = ZONE) -> DataFrame:
    """Every raw line with its typed columns in place of its texts.

    Reading the texts costs far more than anything done with the values.  A job that both validates the
    reports and keeps their readings stores these lines once and takes them for the raw ones in both steps.
    """
    return parse_lines(lines, zone).select(*TYPED_COLUMNS)


def stats_aggregates() -> list[Column]:
    """Aggregates of parsed lines per (report, month): counts, validity flags, bounds and kWh units."""
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("ts_ok")).alias("bad_ts"),
        F.count_if(~F.col("number_ok")).alias("bad_num"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    ]
    # kwh has exactly four decimals, so kwh * 10^4 is an integer: summing it as BIGINT
    # is exact and much cheaper than a wide decimal buffer (ANSI mode raises on overflow).
    units = (F.col("kwh") * F.lit(KWH_UNITS)).cast("bigint")
    for t, suffix in TYPE_SUFFIX.items():
        is_t = F.col("energy_type") == F.lit(t)
        aggs.append(F.count_if(is_t).alias(f"n_{suffix}"))
        aggs.append(F.sum(F.when(is_t, units)).alias(f"u_{suffix}"))
    return aggs


def reading_hashes() -> list[Column]:
    """Four independent 32-bit hashes of a reading's (ts, energy_type, kwh, power_kw), as BIGINT.

    Their sums over a report, with its row count, fingerprint the multiset of its
    readings: order-free and mergeable across months and tasks, and exact as
    BIGINT sums for up to two billion readings per report.
    """
    row = [
        F.coalesce(F.col("ts").cast("string"), F.lit("\u0000")),
        F.coalesce(F.col("energy_type"), F.lit("\u0000")),
        F.coalesce(F.col("kwh").cast("string"), F.lit("\u0000")),
        F.coalesce(F.col("power_kw").cast("string"), F.lit("\u0000")),
    ]
    mask = F.lit(0xFFFFFFFF).cast("bigint")
    out = []
    for i, salt in enumerate(("first", "second")):
        h = F.xxhash64(F.lit(salt), *row)
        out.append((h.bitwiseAND(mask)).alias(f"h{2 * i + 1}"))
        out.append((F.shiftrightunsigned(h, 32)).alias(f"h{2 * i + 2}"))
    return out


FINGERPRINT = ("h1", "h2", "h3", "h4")


def finish_stats(grouped: DataFrame) -> DataFrame:
    """Turn the kWh unit sums of `stats_aggregates` back into exact decimals; keep any extra columns."""
    exact = [(F.col(f"u_{s}").cast("decimal(24,4)") / F.lit(KWH_UNITS)).cast("decimal(24,4)").alias(f"kwh_{s}")
             for s in TYPE_SUFFIX.values()]
    extra = [c for c in grouped.columns if c not in STATS_COLUMNS and not c.startswith("u_")]
    return grouped.select(*[c for c in grouped.columns if not c.startswith("u_")], *exact).select(
        *STATS_COLUMNS, *extra)


def month_stats(lines: DataFrame, zone: str = ZONE, fingerprint: bool = False, has_ts: bool = False,
                extra: tuple[Column, ...] = ()) -> DataFrame:
    """One row per (report_id, local month) of raw lines with counts, flags and exact sums.

    Lines whose timestamp does not parse fall into a NULL month.  This single
    aggregate drives both report validation and the monthly totals.  With
    `fingerprint` it also sums the reading hashes (columns h1-h4); `extra` adds further aggregates.
    """
    parsed = parse_lines(lines, zone, has_ts)
    if fingerprint:
        parsed = parsed.select("*", *reading_hashes())
        extra = (*extra, *[F.sum(h).alias(h) for h in FINGERPRINT])
    return finish_stats(parsed.groupBy("report_id", "month").agg(*stats_aggregates(), *extra))


def report_status(reports: DataFrame, stats: DataFrame) -> DataFrame:
    """validate_reports: (report_id, accepted, reason) for every catalogued report."""
    lacks_type = F.least(*[F.col(f"n_{s}") for s in TYPE_SUFFIX.values()]) == 0
    per_report = stats.groupBy("report_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("bad_ts").alias("bad_ts"),
        F.sum("bad_num").alias("bad_num"),
        F.count_if(F.col("month").isNotNull() & lacks_type).alias("months_lacking"),
    )
    reason = (
        F.when(F.coalesce(F.col("lines"), F.lit(0)) == 0, F.lit("empty"))
        .when(F.col("bad_ts") > 0, F.lit("bad_timestamp"))
        .when(F.col("bad_num") > 0, F.lit("bad_number"))
        .when(F.col("months_lacking") > 0, F.lit("missing_energy_type"))
    )
    return (
        reports.select("report_id")
        .join(per_report, "report_id", "left")
        .select("report_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    )


def file_status(files: DataFrame, headers: DataFrame, stats: DataFrame) -> DataFrame:
    """(report_id, accepted, reason) for every uploaded file.

    A file of which nothing can be read as a table is refused first: 'empty', 'missing_column' or
    'bad_line' (some line is broken); the checks of report_status follow.  `stats` also counts broken lines.
    """
    broken = stats.groupBy("report_id").agg(F.sum("broken").alias("broken"))
    reason = (
        F.when(F.col("reason") == "empty", F.col("reason"))
        .when(F.col("missing_column"), F.lit("missing_column"))
        .when(F.col("broken") > 0, F.lit("bad_line"))
        .otherwise(F.col("reason"))
    )
    return (
        report_status(files, stats)
        .join(headers.select("report_id", "missing_column"), "report_id", "left")
        .join(broken, "report_id", "left")
        .select("report_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    )


def accepted_ids(status: DataFrame) -> DataFrame:
    return status.where(F.col("accepted")).select("report_id")


def normalize_readings(lines: DataFrame, status: DataFrame, zone: str = ZONE,
                       report_bound: int | None = None) -> DataFrame:
    """Typed hourly readings of accepted reports on local wall-clock time; nothing is dropped."""
    keep = broadcast_within(accepted_ids(status), report_bound)
    # Spread the raw scan (a cheap planning question), not the joined plan; the planner
    # still filters by the semi-join before redistributing.
    return (
        parse_lines(spread(lines).join(keep, "report_id", "left_semi"), zone, spread_input=False)
        .select("report_id", "line_no", "ts", "energy_type", "kwh", "power_kw")
    )


def monthly_energy(stats: DataFrame, status: DataFrame, report_bound: int | None = None) -> DataFrame:
    """Monthly totals of accepted reports, each type rounded half to even to whole kWh."""
    keep = broadcast_within(accepted_ids(status), report_bound)
    cols = [
        F.when(F.col(f"n_{s}") > 0, whole_kwh(F.coalesce(F.col(f"kwh_{s}"), F.lit(0)))).alias(f"sum_{s}")
        for s in TYPE_SUFFIX.values()
    ]
    return (
        stats.where(F.col("month").isNotNull())
        .join(keep, "report_id", "left_semi")
        .select("report_id", "month", *cols, F.lit(0).cast("bigint").alias("pv_generated"))
    )


# ---------------------------------------------------------------------------
# Owner-entered PV generation


def classify_generation_entries(entries: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each entry with its kind, parsed value and rejection reason against the monthly rows.

    kind is 'blank' (no effect), 'valid', 'negative' or 'malformed'; an entry
    matching no monthly row is rejected as 'unmatched'.
    """
    v = strip_ws(F.col("value"))
    kind = (
        F.when(v.isNull() | (v == ""), F.lit("blank"))
        .when(v.rlike(r"^[0-9]+$") & v.try_cast("bigint").isNotNull(), F.lit("valid"))
        .when(v.rlike(r"^-[0-9]+$"), F.lit("negative"))
        .otherwise(F.lit("malformed"))
    )
    rows = monthly.select("report_id", "month", F.lit(True).alias("__matched"))
    classified = (
        entries.withColumn("kind", kind)
        .withColumn("pv_value", F.when(F.col("kind") == "valid", v.try_cast("bigint")))
        .join(rows, ["report_id", "month"], "left")
        .withColumn("matched", F.coalesce(F.col("__matched"), F.lit(False)))
        .drop("__matched")
    )
    reason = (
        F.when(~F.col("matched"), F.lit("unmatched"))
        .when(F.col("kind") == "negative", F.lit("negative"))
        .when(F.col("kind") == "malformed", F.lit("malformed"))
    )
    return classified.withColumn("reason", reason)


def generation_winners(classified: DataFrame) -> DataFrame:
    """Per (report_id, month): the valid matched entry value with the greatest (seq, entry_id)."""
    return (
        classified.where(F.col("matched") & (F.col("kind") == "valid"))
        .groupBy("report_id", "month")
        .agg(F.max_by("pv_value", F.struct("seq", "entry_id")).alias("pv_value"))
    )


def apply_generation_winners(monthly: DataFrame, winners: DataFrame) -> DataFrame:
    return (
        monthly.join(winners, ["report_id", "month"], "left")
        .withColumn("pv_generated", F.coalesce(F.col("pv_value"), F.col("pv_generated")))
        .select("report_id", "month", "sum_p_plus", "sum_p_minus", "sum_q_plus", "sum_q_minus", "pv_generated")
    )


def apply_generation_updates(monthly: DataFrame, classified: DataFrame) -> DataFrame:
    """Set pv_generated to the valid matched entry with the greatest (seq, entry_id)."""
    return apply_generation_winners(monthly, generation_winners(classified))


def rejected_generation_entries(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "entry_id", "report_id", "month", "value", "seq", "entered_at", "reason")


# ---------------------------------------------------------------------------
# Report-level totals and consumption profile


def report_totals(monthly: DataFrame) -> DataFrame:
    """Totals over the already rounded months, and the count of months with an import value."""
    return monthly.groupBy("report_id").agg(
        F.sum("sum_p_plus").alias("total_p_plus"),
        F.sum("sum_p_minus").alias("total_p_minus"),
        F.sum("pv_generated").alias("total_pv_generated"),
        F.count("sum_p_plus").alias("month_count"),
    )


def with_consumption_profile(totals: DataFrame) -> DataFrame:
    """Add direct and total consumption, the on-site share of generation and monthly averages."""
    from solarledger.functions.rounding import r2

    i, e, g, n = (F.col(c) for c in ("total_p_plus", "total_p_minus", "total_pv_generated", "month_count"))
    direct = F.greatest(F.lit(0).cast("bigint"), g - e)
    share = F.when(g == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), r2((F.lit(1.0) - F.try_divide(e, g)) * F.lit(100.0))))

    def avg(x: Column) -> Column:
        return F.try_divide(x, n).try_cast("bigint")

    return (
        totals.withColumn("direct_consumption", direct)
        .withColumn("total_total_consumption", F.col("direct_consumption") + i)
        .withColumn("direct_consumption_percent", share)
        .withColumn("avg_generation_month", avg(g))
        .withColumn("avg_p_minus_month", avg(e))
        .withColumn("avg_p_plus_month", avg(i))
        .withColumn("avg_total_month", avg(F.col("total_total_consumption")))
        .withColumn("avg_direct_month", avg(F.col("direct_consumption")))
    )


PROFILE_COLUMNS = (
    "report_id", "direct_consumption", "total_total_consumption", "direct_consumption_percent",
    "avg_generation_month", "avg_p_minus_month", "avg_p_plus_month", "avg_total_month", "avg_direct_month",
)


def fleet_monthly_energy(monthly: DataFrame) -> DataFrame:
    """Totals over all reports per calendar month."""
    return monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("sum_p_plus").alias("total_p_plus"),
        F.sum("sum_p_minus").alias("total_p_minus"),
        F.sum("pv_generated").alias("total_pv_generated"),
    )


# ---------------------------------------------------------------------------
# Data-quality profiles


def partial_months(monthly: DataFrame, readings: DataFrame, zone: str = ZONE) -> DataFrame:
    """How complete each report month is: distinct import hours against the hours of the month."""
    from solarledger.functions.timeparse import hours_in_month

    present = (
        readings.where(F.col("energy_type") == "P+")
        .select("report_id", month_start(F.col("ts")).alias("month"), "ts")
        .distinct()
        .groupBy("report_id", "month")
        .agg(F.count(F.lit(1)).alias("hours_present"))
    )
    return (
        monthly.select("report_id", "month")
        .join(present, ["report_id", "month"], "left")
        .select(
            "report_id", "month",
            F.coalesce(F.col("hours_present"), F.lit(0)).cast("bigint").alias("hours_present"),
            hours_in_month(F.col("month"), zone).alias("hours_in_month"),
        )
        .withColumn("complete", F.col("hours_present") == F.col("hours_in_month"))
    )


# Lines per bucket when carrying a running maximum through a report's file order.
LINE_BUCKET = 1 << 16


def report_line_anomalies(lines: DataFrame, reports: DataFrame, zone: str = ZONE) -> DataFrame:
    """Per accepted report: blanks, exact repeats, doubled hours, late corrections, unknown types.

    All lines are parsed once into a slim table written to the shared working
    folder.  Report validation reads it first; then the lines of accepted reports
    are grouped twice, in tasks of a bounded number of rows: by hour, for exact
    repeats, doubled hours and the plain counts, and in file order, for late lines.
    """
    from solarledger.sources.storage import materialize

    raw_cols = ["report_id", "line_no", "object_no", "ts_text", "energy_type", "kwh_text", "power_text"]
    slim = materialize(spread(lines).select(*raw_cols, meter_wall_clock(F.col("ts_text"), zone).alias("ts")),
                       "line_anomalies")
    n_lines = slim.count()
    accepted = materialize(accepted_ids(report_status(reports, month_stats(slim, zone, has_ts=True))), "accepted")
    kept = slim.join(broadcast_within(accepted, accepted.count()), "report_id", "left_semi")
    kwh_t = strip_ws(F.col("kwh_text"))
    known = F.coalesce(F.col("energy_type").isin(*ENERGY_TYPES), F.lit(False))

    # Exact repeats have all seven columns in common, so also the hour; grouping treats NULL as equal to NULL.
    hour = ["report_id", "object_no", "ts", "energy_type"]
    counted = (
        in_small_tasks(kept, n_lines, *hour)
        .groupBy(*raw_cols, "ts").agg(F.count(F.lit(1)).alias("__n"))
        .groupBy(*hour)
        .agg(
            F.sum("__n").alias("__lines"),
            F.count(F.lit(1)).alias("__distinct"),
            F.sum(F.when(kwh_t.isNull() | (kwh_t == ""), F.col("__n")).otherwise(0)).alias("__blank"),
        )
        .groupBy("report_id")
        .agg(
            F.sum("__lines").alias("lines"),
            F.sum("__blank").alias("blank_quantities"),
            F.sum(F.col("__lines") - F.col("__distinct")).alias("repeated_lines"),
            F.count_if(F.col("__lines") >= 2).alias("multi_line_hours"),
            F.sum(F.when(~known, F.col("__lines")).otherwise(0)).alias("unknown_types"),
        )
    )
    # Lines without an object number form one object of their own; a join never matches NULL keys.
    object_key = F.coalesce(F.concat(F.lit("="), "object_no"), F.lit(""))
    late = (
        prior_max_in_group(kept.select("report_id", object_key.alias("object"), "line_no", "ts"),
                           ["report_id", "object"], "line_no", "ts", LINE_BUCKET, "__prior_max", n_lines)
        .groupBy("report_id")
        .agg(F.count_if(F.col("ts") < F.col("__prior_max")).alias("late_lines"))
    )
    return counted.join(late, "report_id", "left").select(
        "report_id", "lines", "blank_quantities", "repeated_lines", "multi_line_hours",
        F.coalesce(F.col("late_lines"), F.lit(0)).cast("bigint").alias("late_lines"), "unknown_types",
    )


def site_energy_history(lines: DataFrame, reports: DataFrame, report_bound: int | None = None) -> DataFrame:
    """One hourly energy series per metering object, merged from the lines of all `reports`.

    Of the lines for one object, hour and energy type, one with a quantity wins over a blank one,
    then the latest upload, then the latest line.  The winner is a greatest value, so lines merge in
    any order and repeated ones change nothing.  Hours are instants: the two hours of the autumn clock
    change stay apart.  `distinct_values` counts the different quantities that were given.

    Lines are first merged per quantity and then per hour; one shuffle and one sort serve both steps.
    """
    uploads = broadcast_within(reports.select("report_id", "uploaded_at"), report_bound)
    hour = ["hour_start", "object_no", "energy_type"]
    kept = (
        lines.where(F.col("energy_type").isin(*ENERGY_TYPES) & (strip_ws("object_no") != ""))
        .join(uploads, "report_id")
        .select("object_no", meter_instant(F.col("ts_text")).alias("hour_start"), "energy_type", "report_id", "uploaded_at",
                "line_no", plain_decimal("kwh_text", "decimal(14,4)").alias("kwh"))
    )
    return (
        in_small_tasks(kept, lines.count(), *hour)
        .groupBy(*hour, "kwh").agg(F.max(F.struct("uploaded_at", "report_id", "line_no")).alias("latest"))
        .groupBy(*hour)
        .agg(F.max(F.struct(F.col("kwh").isNotNull().alias("given"), "latest", "kwh")).alias("best"),
             F.count("kwh").alias("distinct_values"))
        .select("object_no", "hour_start", "energy_type", "best.kwh", "best.latest.report_id", "distinct_values")
    )


def approx_hourly_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly import and export per report.

    percentile_approx keeps a mergeable sketch per group, so a report of any size
    is summarised without gathering its rows; its rank error is at most n / accuracy.
    """
    kwh = F.col("kwh").cast("double")
    q = F.percentile_approx(kwh, [0.5, 0.9, 0.99], accuracy)
    return (
        readings.where(F.col("energy_type").isin("P+", "P-") & F.col("kwh").isNotNull())
        .groupBy("report_id", "energy_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"), F.max(kwh).alias("max_kwh"))
        .select(
            "report_id", "energy_type", "n",
            F.col("__q")[0].alias("q50"), F.col("__q")[1].alias("q90"), F.col("__q")[2].alias("q99"),
            "max_kwh",
        )
    )
