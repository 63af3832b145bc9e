"""Estimate PV generation for report months where the owner entered none.

Generation is learned as a ratio to the month's export, since export is the
part of generation the meter sees.  The ratio is taken, in order of
preference, from the report's own months with entered generation, from all
reports' entries for the same calendar month of the year, or from all entries.
An estimate is never below the month's export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def generation_ratios(monthly: DataFrame, entered: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(per report, per calendar month of year, overall) ratios of entered generation to export."""
    train = monthly.join(entered, ["report_id", "month"], "left_semi").where(F.col("sum_p_minus") > 0)

    def ratio(df):
        return df.agg((F.sum("pv_generated") / F.sum("sum_p_minus")).alias("ratio"),
                      F.count(F.lit(1)).alias("training_months"))

    per_report = ratio(train.groupBy("report_id"))
    per_season = ratio(train.groupBy(F.month("month").alias("moy")))
    overall = train.agg((F.sum("pv_generated") / F.sum("sum_p_minus")).alias("ratio"))
    return per_report, per_season, overall


def estimate_missing_generation(monthly: DataFrame, classified: DataFrame) -> DataFrame:
    """Per report month with no applied entry: the estimated generation and the basis used."""
    entered = (
        classified.where(F.col("matched") & (F.col("kind") == "valid"))
        .select("report_id", "month").distinct()
    )
    per_report, per_season, overall = generation_ratios(monthly, entered)
    overall_ratio = overall.select("ratio").scalar()
    missing = monthly.join(entered, ["report_id", "month"], "left_anti")
    joined = (
        missing.withColumn("moy", F.month("month"))
        .join(per_report.select("report_id", F.col("ratio").alias("r_report"),
                                F.col("training_months").alias("n_report")), "report_id", "left")
        .join(F.broadcast(per_season.select("moy", F.col("ratio").alias("r_season"),
                                            F.col("training_months").alias("n_season"))), "moy", "left")
    )
    basis = (
        F.when(F.col("r_report").isNotNull(), F.lit("report"))
        .when(F.col("r_season").isNotNull(), F.lit("calendar_month"))
        .when(overall_ratio.isNotNull(), F.lit("fleet"))
    )
    ratio = F.coalesce(F.col("r_report"), F.col("r_season"), overall_ratio)
    estimate = F.greatest(F.col("sum_p_minus").cast("double"), F.col("sum_p_minus") * ratio)
    return joined.select(
        "report_id", "month", "sum_p_minus",
        F.when(ratio.isNotNull(), F.round(estimate, 0).cast("bigint")).alias("estimated_pv_generated"),
        basis.alias("basis"),
        F.coalesce(F.col("n_report"), F.col("n_season"), F.lit(0)).cast("bigint").alias("training_months"),
    )
