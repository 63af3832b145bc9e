"""Net-metering plan comparison.

Three plans settle a period's import I and export E:

1. a fee per recovered kWh (the lesser of I and E), the rest bought or sold;
2. a monthly fee per kW of plant power, the rest bought or sold;
3. no fee, but the grid keeps a percentage of the export before netting.

The strictly cheapest balance names the winner; a tie names none (0).  Every
function here is a column projection over one row per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarledger.functions.rounding import finite, max0, no_nan, r2, trunc_long

BALANCE_COLUMNS = (
    "report_id", "eu_kwh_plan", "eu_kw_plan", "missing_kwh_first", "unused_kwh_first", "eu_buy_first",
    "eu_sell_first", "missing_kwh_third", "unused_kwh_third", "eu_buy_third", "eu_sell_third",
    "balance_first", "balance_second", "balance_third", "best_plan",
)


def strict_winner(b1: Column, b2: Column, b3: Column) -> Column:
    """1, 2 or 3 when that balance is strictly below both others, else 0 (ties and NULLs)."""
    return (
        F.when((b1 < b2) & (b1 < b3), F.lit(1))
        .when((b2 < b1) & (b2 < b3), F.lit(2))
        .when((b3 < b1) & (b3 < b2), F.lit(3))
        .otherwise(F.lit(0))
    )


def with_plan_balances(inputs: DataFrame) -> DataFrame:
    """Add the plan costs to rows holding report totals and tariff terms.

    A NULL or NaN term leaves every value computed from it NULL, and the winner 0.
    """
    i, e, n = F.col("total_p_plus"), F.col("total_p_minus"), F.col("month_count")
    price_kwh, price_kw, plant, supplier, sell = (
        no_nan(F.col(c)) for c in ("price_kwh", "price_kw", "plant_power", "supplier_price", "sell_price"))
    percent = F.col("price_percent")
    zero = F.lit(0).cast("bigint")
    kept = e * (F.lit(100) - percent) / F.lit(100)
    df = (
        inputs.withColumn("eu_kwh_plan", r2(F.least(i, e) * price_kwh))
        .withColumn("eu_kw_plan", r2(price_kw * plant * n))
        .withColumn("missing_kwh_first", F.greatest(zero, i - e))
        .withColumn("unused_kwh_first", F.greatest(zero, e - i))
        .withColumn("eu_buy_first", F.abs(r2(F.col("missing_kwh_first") * supplier)))
        .withColumn("eu_sell_first", r2(F.col("unused_kwh_first") * sell))
        .withColumn("missing_kwh_third", trunc_long(max0(i - kept)))
        .withColumn("unused_kwh_third", trunc_long(max0(kept - i)))
        .withColumn("eu_buy_third", F.abs(r2(F.col("missing_kwh_third") * supplier)))
        .withColumn("eu_sell_third", r2(F.col("unused_kwh_third") * sell))
        .withColumn("balance_first", r2(F.col("eu_kwh_plan") + F.col("eu_buy_first") - F.col("eu_sell_first")))
        .withColumn("balance_second", r2(F.col("eu_kw_plan") + F.col("eu_buy_first") - F.col("eu_sell_first")))
        .withColumn("balance_third", r2(F.col("eu_buy_third") - F.col("eu_sell_third")))
    )
    return df.withColumn("best_plan", strict_winner(F.col("balance_first"), F.col("balance_second"),
                                                    F.col("balance_third")))


def with_input_warnings(inputs: DataFrame) -> DataFrame:
    """Flag an unset plant power (exactly 0) and a period with no entered generation."""
    return (
        inputs.withColumn("no_plant_power", F.coalesce(F.col("plant_power") == 0, F.lit(False)))
        .withColumn("no_generation", F.col("total_pv_generated") == 0)
    )


def plan_inputs(totals: DataFrame, report_tariffs: DataFrame) -> DataFrame:
    """Report totals paired with the report's tariff; a report without a tariff has no row."""
    return totals.join(report_tariffs, "report_id", "inner")


def plan_table(balances: DataFrame) -> DataFrame:
    """Three rows per report, one per plan, as the comparison table lays them out."""
    def plan(code: int, fee: Column, sfx: str, balance: str) -> Column:
        return F.struct(
            F.lit(code).alias("plan"), fee.cast("double").alias("fee"),
            F.col(f"missing_kwh_{sfx}").alias("missing_kwh"), F.col(f"eu_buy_{sfx}").alias("buy_eur"),
            F.col(f"unused_kwh_{sfx}").alias("unused_kwh"), F.col(f"eu_sell_{sfx}").alias("sell_eur"),
            F.col(balance).alias("balance"),
        )

    rows = F.array(
        plan(1, F.col("eu_kwh_plan"), "first", "balance_first"),
        plan(2, F.col("eu_kw_plan"), "first", "balance_second"),
        plan(3, F.lit(0.0), "third", "balance_third"),
    )
    return (
        balances.select("report_id", "best_plan", F.inline(rows))
        .withColumn("is_best", F.col("plan") == F.col("best_plan"))
        .select("report_id", "plan", "fee", "missing_kwh", "buy_eur", "unused_kwh", "sell_eur", "balance", "is_best")
    )


def best_plan_counts(balances: DataFrame) -> DataFrame:
    """Reports won by each plan (1-3) and ended in a tie (0), with their share of all reports."""
    spark = balances.sparkSession
    counts = balances.groupBy("best_plan").agg(F.count(F.lit(1)).alias("reports"))
    total = balances.select(F.count(F.lit(1))).scalar()
    codes = spark.createDataFrame([(c,) for c in range(4)], "best_plan INT")
    return (
        codes.join(F.broadcast(counts), "best_plan", "left")
        .select("best_plan", F.coalesce(F.col("reports"), F.lit(0)).cast("bigint").alias("reports"))
        .withColumn("share", F.when(total > 0, F.col("reports") / total))
    )


# The tariff terms that each plan's balance depends on.
PLAN_TERMS = {
    "first": ("price_kwh", "supplier_price", "sell_price"),
    "second": ("price_kw", "plant_power", "supplier_price", "sell_price"),
    "third": ("price_percent", "supplier_price", "sell_price"),
}


def tariff_history_impact(versions: DataFrame, copied: DataFrame, totals: DataFrame, edited: DataFrame) -> DataFrame:
    """Per tariff version, the reports that copied it and what the three plans cost those whose owners kept it.

    `copied` pairs reports with version_id, NULL for reports uploaded while no version stood: those
    share one row, with every term 0.  `edited` holds the reports with an edit of their own.
    """
    terms = ("price_kwh", "price_kw", "price_percent", "supplier_price", "sell_price", "plant_power")
    own = copied.join(versions.select("version_id", *terms), "version_id", "left").join(
        edited.select("report_id", F.lit(True).alias("edited")).distinct(), "report_id", "left")
    zero = F.col("version_id").isNull()
    own = own.select("report_id", "version_id", F.col("edited").isNull().alias("kept"),
                     *[F.when(zero, F.lit(0)).otherwise(F.col(t)).alias(t) for t in terms])
    costs = []
    for plan, used in PLAN_TERMS.items():
        known = F.lit(True)
        for term in used:
            known = known & finite(F.col(term))
        # Balances are whole cents, so their decimal sum is exact in any order.
        total = F.sum(F.when(F.col("kept") & known, F.col(f"balance_{plan}").try_cast("decimal(20,2)"))).cast("double")
        costs.append(F.when(F.count_if("kept") == 0, F.lit(0.0)).otherwise(total).alias(f"total_{plan}"))
    counts = with_plan_balances(totals.join(own, "report_id")).groupBy("version_id").agg(
        F.count(F.lit(1)).alias("copied"), F.count_if("kept").alias("kept"), *costs)
    heads = versions.select("version_id", "tariff_id", "tariff_date")
    numbers = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("copied", "kept")]
    numbers += [F.when(F.col("copied").isNull(), F.lit(0.0)).otherwise(F.col(f"total_{plan}")).alias(f"total_{plan}") for plan in PLAN_TERMS]
    unversioned = counts.where(F.col("version_id").isNull())
    return heads.join(counts, "version_id", "left").unionByName(unversioned, allowMissingColumns=True).select(
        "version_id", "tariff_id", "tariff_date", *numbers)


def owner_monthly_dashboard(reports: DataFrame, copies: DataFrame, monthly: DataFrame, net_billing: DataFrame,
                            report_tariffs: DataFrame) -> DataFrame:
    """Per owner and month: energy, the balance at spot prices and that of each report's cheapest plan in that month.

    `copies` is the result of repeated_uploads: of equal uploads only the first counts.  Each report's month is
    costed by itself, so the least balances of a year's months need not belong to one plan.  A month's plan
    balance is NULL if a report has none, and its spot balance is NULL if there are no prices at all.
    """
    later = copies.where(F.col("report_id") != F.col("first_report_id"))
    owned = reports.where(F.col("owner_id").isNotNull()).select("report_id", "owner_id").join(later, "report_id", "left_anti")
    months = monthly.join(owned, "report_id").select(
        "owner_id", "report_id", "month", F.col("sum_p_plus").alias("total_p_plus"),
        F.col("sum_p_minus").alias("total_p_minus"), F.lit(1).alias("month_count"))
    spot = net_billing.where(F.col("month").isNotNull()).select(
        "report_id", "month", (F.col("p_plus") + F.col("p_minus")).alias("spot"), "unpriced_rows")
    costed = with_plan_balances(months.join(report_tariffs, "report_id", "left")).withColumn(
        "least", F.least("balance_first", "balance_second", "balance_third"))
    return costed.join(spot, ["report_id", "month"], "left").groupBy("owner_id", "month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("total_p_plus").alias("import_kwh"),
        F.sum("total_p_minus").alias("export_kwh"),
        r2(F.sum("spot")).alias("spot_balance"),
        F.sum("unpriced_rows").alias("unpriced_rows"),
        F.when(F.count("least") == F.count(F.lit(1)), r2(F.sum("least"))).alias("plan_balance"),
    )
