"""Tariffs: the default catalogue, per-report snapshots and owner or administrator edits.

A report's tariff is a snapshot of the latest default tariff taken when the
report is accepted; later catalogue changes never touch existing snapshots.
All change sets are applied in bulk: each function takes the current table and
a DataFrame of changes and returns the next version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarledger.functions.joins import broadcast_within
from solarledger.functions.rounding import finite
from solarledger.functions.timeparse import utc_date
from solarledger.tables import EDITABLE_TERMS, TARIFF_TERMS

TARIFF_COLUMNS = ("tariff_id", "tariff_date", *TARIFF_TERMS)
SNAPSHOT_COLUMNS = ("report_id", "tariff_date", *TARIFF_TERMS, "updated_at")


def latest_default_tariff(tariffs: DataFrame) -> DataFrame:
    """The tariff with the greatest date (future dates included, NULL dates last); ties by greatest id."""
    return (
        tariffs.select(*TARIFF_COLUMNS)
        .orderBy(F.col("tariff_date").desc_nulls_last(), F.col("tariff_id").desc())
        .limit(1)
    )


def _latest_as_scalar(tariffs: DataFrame) -> Column:
    """The latest tariff as one struct value (NULL when the catalogue is empty)."""
    return latest_default_tariff(tariffs).select(F.struct(*TARIFF_COLUMNS)).scalar()


def assign_default_tariff(accepted: DataFrame, tariffs: DataFrame, now: Column) -> DataFrame:
    """One snapshot of the latest default tariff per accepted report, stamped `now`.

    With an empty catalogue every term is 0 and the date is the UTC date of `now`; an undated tariff stays undated.
    """
    latest = _latest_as_scalar(tariffs)
    int_terms = {"price_percent"}
    cols = [F.when(latest.isNull(), utc_date(now)).otherwise(latest["tariff_date"]).alias("tariff_date")]
    for t in TARIFF_TERMS:
        zero = F.lit(0).cast("int" if t in int_terms else "double")
        cols.append(F.when(latest.isNull(), zero).otherwise(latest[t]).alias(t))
    return accepted.select("report_id", *cols, now.alias("updated_at"))


def tariff_version_at(reports: DataFrame, history: DataFrame, n_versions: int) -> DataFrame:
    """The default tariff each report copied: (report_id, version_id), NULL when none stood at its upload.

    A version stands from entered_at until just before removed_at.  Of those standing, the one with
    the greatest date counts (undated ones last), ties by greatest tariff and version id.  The winner
    of each stretch of time between two changes is worked out first, so that a report meets one row.
    """
    changes = history.select(F.explode(F.array("entered_at", "removed_at")).alias("since")).where("since IS NOT NULL").distinct()
    stands = (F.col("entered_at") <= F.col("since")) & (F.col("removed_at").isNull() | (F.col("since") < F.col("removed_at")))
    winners = changes.join(broadcast_within(history, n_versions), stands, "left").groupBy("since").agg(
        F.max(F.struct("tariff_date", "tariff_id", "version_id"))["version_id"].alias("version_id"))
    until = F.lead("since").over(Window.partitionBy().orderBy("since"))
    stretches = broadcast_within(winners.withColumn("until", until), 2 * n_versions)
    within = (F.col("uploaded_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("uploaded_at") < F.col("until")))
    return reports.join(stretches, within, "left").select("report_id", "version_id")


def validate_tariff_edits(edits: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each owner edit with valid and reason: missing_term, negative_plant_power, unknown_report."""
    all_finite = F.lit(True)
    for t in EDITABLE_TERMS:
        all_finite = all_finite & finite(F.col(t))
    known = accepted.select("report_id", F.lit(True).alias("__known"))
    reason = (
        F.when(~all_finite, F.lit("missing_term"))
        .when(F.col("plant_power") < 0, F.lit("negative_plant_power"))
        .when(F.col("__known").isNull(), F.lit("unknown_report"))
    )
    return (
        edits.join(known, "report_id", "left")
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("__known")
    )


def update_report_tariffs(snapshots: DataFrame, validated_edits: DataFrame) -> DataFrame:
    """Apply each report's latest valid edit (greatest seq, then edit_id) to its snapshot."""
    latest = (
        validated_edits.where(F.col("valid"))
        .groupBy("report_id")
        .agg(F.max_by(F.struct("edit_id", "edited_at", *EDITABLE_TERMS), F.struct("seq", "edit_id")).alias("e"))
    )
    joined = snapshots.join(latest, "report_id", "left")
    edited = F.col("e").isNotNull()
    cols = []
    for t in SNAPSHOT_COLUMNS:
        if t in EDITABLE_TERMS:
            cols.append(F.when(edited, F.col("e")[t]).otherwise(F.col(t)).alias(t))
        elif t == "updated_at":
            cols.append(F.when(edited, F.col("e")["edited_at"]).otherwise(F.col(t)).alias(t))
        else:
            cols.append(F.col(t))
    return joined.select(*cols, F.col("e")["edit_id"].alias("edit_id"))


def validate_default_tariffs(changes: DataFrame) -> DataFrame:
    """Inserts and updates of the catalogue with valid and reason ('missing_field')."""
    complete = F.col("tariff_date").isNotNull()
    for t in TARIFF_TERMS:
        complete = complete & finite(F.col(t))
    return (
        changes.where(F.col("action").isin("insert", "update"))
        .select("change_id", "tariff_id", complete.alias("valid"))
        .withColumn("reason", F.when(~F.col("valid"), F.lit("missing_field")))
    )


def review_tariff_changes(tariffs: DataFrame, changes: DataFrame) -> DataFrame:
    """Every change with whether it takes effect when applied one at a time in (seq, change_id) order.

    Presence of a tariff id depends only on the changes to that id.  After an
    insert with complete fields the id is present (it either was, and the insert
    is rejected, or it becomes so); after a delete it is absent.  The presence
    before a change is therefore the kind of the last such change before it, or
    the initial catalogue when there is none, which a window over the id gives.
    """
    fields_ok = validate_default_tariffs(changes).select("change_id", F.col("valid").alias("__fields_ok"))
    existing = tariffs.select("tariff_id", F.lit(True).alias("__initial")).distinct()
    is_insert, is_update, is_delete = (F.col("action") == a for a in ("insert", "update", "delete"))
    decisive = F.when((is_insert & F.col("__fields_ok")) | is_delete, F.col("action"))
    before = Window.partitionBy("tariff_id").orderBy("seq", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    staged = (
        changes.join(fields_ok, "change_id", "left")
        .join(existing, "tariff_id", "left")
        .withColumn("__fields_ok", F.coalesce(F.col("__fields_ok"), F.lit(False)))
        .withColumn("__last", F.last(decisive, ignorenulls=True).over(before))
        .withColumn(
            "present_before",
            F.when(F.col("__last").isNotNull(), F.col("__last") == "insert")
            .otherwise(F.coalesce(F.col("__initial"), F.lit(False))),
        )
    )
    reason = (
        F.when(~F.coalesce(F.col("action").isin("insert", "update", "delete"), F.lit(False)), F.lit("unknown_action"))
        .when(is_insert & F.col("present_before"), F.lit("already_present"))
        .when((is_update | is_delete) & ~F.col("present_before"), F.lit("not_present"))
        .when((is_insert | is_update) & ~F.col("__fields_ok"), F.lit("missing_field"))
    )
    return (
        staged.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .drop("__fields_ok", "__initial", "__last")
    )


def maintain_default_tariffs(tariffs: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The catalogue after all accepted changes: deleted ids gone, inserted and updated ids as last set."""
    accepted = reviewed.where(F.col("accepted"))
    order = F.struct("seq", "change_id")
    final = accepted.groupBy("tariff_id").agg(
        F.max_by("action", order).alias("__last_action"),
        F.max_by(F.when(F.col("action") != "delete", F.struct(*TARIFF_COLUMNS)),
                 F.when(F.col("action") != "delete", order)).alias("__row"),
    )
    untouched = tariffs.join(final, "tariff_id", "left_anti").select(*TARIFF_COLUMNS)
    changed = final.where(F.col("__last_action") != "delete").select(
        *[F.col("__row")[c].alias(c) for c in TARIFF_COLUMNS])
    return untouched.unionByName(changed)


def rejected_tariff_changes(reviewed: DataFrame) -> DataFrame:
    return reviewed.where(~F.col("accepted")).select("change_id", "seq", "action", "tariff_id", "reason")
