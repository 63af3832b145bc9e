"""Spot prices: price-file lines, scraped price pages and the stored hourly series.

Prices are market prices in EUR per MWh for a wall-clock hour.  Their text is
never shifted between zones: a line whose stamp carries an offset is refused.
The stored series holds one price per hour; a price once stored always wins
over later files, which can only fill hours still missing.

"First" is always an aggregate minimum over an explicit ordering struct, which
Spark combines per task before the shuffle by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarledger import ZONE
from solarledger.functions.text import decode_html_text, is_plain_decimal, plain_decimal, strip_ws
from solarledger.functions.timeparse import (
    ZONED_STAMP, hour_exists, iso_date, month_start, price_wall_clock,
)

PRICE_TYPE = "decimal(12,4)"


# ---------------------------------------------------------------------------
# Price files


def read_spot_lines(price_files: DataFrame) -> DataFrame:
    """Each price-file line with ts, price, valid and reason ('offset', 'bad_timestamp', 'bad_price')."""
    date_t = strip_ws(F.col("date_text"))
    price_t = strip_ws(F.col("price_text"))
    ts = price_wall_clock(date_t)
    price = F.when(is_plain_decimal(price_t), price_t.try_cast(PRICE_TYPE))
    reason = (
        F.when(F.coalesce(date_t.rlike(ZONED_STAMP), F.lit(False)), F.lit("offset"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(price.isNull(), F.lit("bad_price"))
    )
    staged = price_files.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return (
        staged.withColumn("ts", F.when(F.col("valid"), ts))
        .withColumn("price", F.when(F.col("valid"), price))
    )


def valid_spot_lines(price_files: DataFrame) -> DataFrame:
    return read_spot_lines(price_files).where(F.col("valid")).select(
        "file_path", "loaded_at", "line_no", "ts", "price")


def _load_order() -> list[Column]:
    return [F.col("loaded_at"), F.col("file_path"), F.col("line_no")]


def dedupe_spot_prices(valid_lines: DataFrame) -> DataFrame:
    """One price per (file, hour): the valid line with the least line_no."""
    return (
        valid_lines.groupBy("file_path", "ts")
        .agg(F.min(F.struct("line_no", "price")).alias("first"))
        .select("file_path", "ts", F.col("first.price").alias("price"), F.col("first.line_no").alias("line_no"))
    )


def refresh_spot_prices(valid_lines: DataFrame) -> DataFrame:
    """The hourly series after loading every file in load order, stored prices always winning.

    For each hour the first file in (loaded_at, file_path) order with a valid line
    for it wins, and inside that file its least line_no.
    """
    return (
        valid_lines.groupBy("ts")
        .agg(F.min(F.struct(*_load_order(), F.col("price"))).alias("first"))
        .select("ts", F.col("first.price").alias("price"), F.col("first.file_path").alias("file_path"))
    )


def append_spot_prices(stored: DataFrame, incoming_valid: DataFrame) -> DataFrame:
    """Only the hours of the incoming files that the stored series lacks, first file and line winning."""
    fresh = refresh_spot_prices(incoming_valid)
    return fresh.join(stored.select("ts"), "ts", "left_anti")


def new_spot_prices(valid_lines: DataFrame, file_path: Column | str) -> DataFrame:
    """Hours the file `file_path` adds over the series of the files loaded before it."""
    target = F.lit(file_path) if isinstance(file_path, str) else file_path
    mark = valid_lines.where(F.col("file_path") == target).select(F.max("loaded_at")).scalar()
    earlier = valid_lines.where(
        (F.col("loaded_at") < mark) | ((F.col("loaded_at") == mark) & (F.col("file_path") < target)))
    incoming = (
        valid_lines.where(F.col("file_path") == target)
        .groupBy("ts").agg(F.min(F.struct("line_no", "price")).alias("first"))
        .select("ts", F.col("first.price").alias("price"), F.col("first.line_no").alias("line_no"))
    )
    return incoming.join(earlier.select("ts"), "ts", "left_anti")


def last_loaded_file(price_files: DataFrame) -> Column:
    """The path of the file loaded last (greatest loaded_at, then path), as a scalar."""
    return price_files.select(F.max_by("file_path", F.struct("loaded_at", "file_path"))).scalar()


def spot_load_summary(price_files: DataFrame, lines: DataFrame, series: DataFrame) -> DataFrame:
    """Per file: load time, lines, valid lines, hours it priced first and load status."""
    per_file = lines.groupBy("file_path").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("valid")).alias("valid_lines"),
    )
    added = series.groupBy("file_path").agg(F.count(F.lit(1)).alias("new_rows"))
    return (
        per_file.join(added, "file_path", "left")
        .withColumn("new_rows", F.coalesce(F.col("new_rows"), F.lit(0)).cast("bigint"))
        .withColumn("status", F.when(F.col("new_rows") > 0, F.lit("loaded")).otherwise(F.lit("no_new_data")))
        .select("file_path", "loaded_at", "lines", "valid_lines", "new_rows", "status")
    )


def spot_price_conflicts(valid_lines: DataFrame) -> DataFrame:
    """Hours whose valid lines carry two or more prices: stored price beside the latest revision."""
    order = F.struct(*_load_order())
    return (
        valid_lines.groupBy("ts")
        .agg(
            F.min(F.struct(*_load_order(), F.col("price"))).alias("first"),
            F.max_by("price", order).alias("latest_price"),
            F.count_distinct("price").alias("distinct_prices"),
            F.count_distinct("file_path").alias("files"),
        )
        .where(F.col("distinct_prices") >= 2)
        .select("ts", F.col("first.price").alias("stored_price"), "latest_price", "distinct_prices", "files")
    )


def spot_monthly_summary(series: DataFrame) -> DataFrame:
    return (
        series.groupBy(month_start(F.col("ts")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_if(F.col("price") < 0).alias("negative_hours"),
        )
    )


def spot_hours(series: DataFrame, zone: str = ZONE) -> DataFrame:
    """Every wall-clock hour that exists in `zone` from the first to the last hour of the series.

    Days are generated from the two bounds, then each day is expanded to its
    hours in parallel, so no task builds the whole calendar.
    """
    bounds = series.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"))
    days = days.repartition("day")
    hours = days.select(
        "lo", "hi",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)),
                              lambda h: F.timestamp_add("HOUR", h, F.col("day").cast("timestamp_ntz")))).alias("ts"),
    )
    return hours.where((F.col("ts") >= F.col("lo")) & (F.col("ts") <= F.col("hi")) & hour_exists(F.col("ts"), zone)
                       ).select("ts")


def spot_gaps(series: DataFrame, zone: str = ZONE) -> DataFrame:
    """The hours of spot_hours that have no price."""
    return spot_hours(series, zone).join(series.select("ts"), "ts", "left_anti")


# ---------------------------------------------------------------------------
# Price pages


def extract_spot_prices(pages: DataFrame) -> DataFrame:
    """Hour and price rows of the first <tbody> of each page; broken pages and rows give none."""
    tbody_re = r"(?is)<tbody\b[^>]*>(.*?)(?:</tbody\s*>|$)"
    tr_re = r"(?is)<tr\b[^>]*>(.*?)(?:</tr\s*>|(?=<tr\b)|$)"
    td_re = r"(?is)<td\b[^>]*>(.*?)(?:</td\s*>|(?=<td\b)|(?=</tr\b)|$)"
    has_body = F.col("html").rlike(r"(?is)<tbody\b")
    body = F.regexp_extract(F.col("html"), tbody_re, 1)
    rows = (
        pages.where(has_body)
        .select("page_id", "page_date", F.posexplode(F.regexp_extract_all(body, F.lit(tr_re), 1)).alias("pos", "tr"))
        .withColumn("cells", F.regexp_extract_all(F.col("tr"), F.lit(td_re), 1))
        .where(F.size("cells") >= 2)
    )
    ts_text = decode_html_text(F.col("cells")[0])
    price_text = decode_html_text(F.col("cells")[1])
    return (
        rows.select(
            "page_id", "page_date", (F.col("pos") + 1).cast("int").alias("row_pos"),
            price_wall_clock(ts_text).alias("ts"),
            plain_decimal(price_text, PRICE_TYPE).alias("price"),
        )
        .where(F.col("ts").isNotNull() & F.col("price").isNotNull())
    )


def date_spine(ranges: DataFrame) -> DataFrame:
    """Each fetch range expanded to its days, both ends included; malformed or reversed ranges give none."""
    start, end = iso_date(F.col("start_date")), iso_date(F.col("end_date"))
    return (
        ranges.select("range_id", start.alias("s"), end.alias("e"))
        .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
        .select("range_id", F.explode(F.sequence("s", "e")).alias("day"))
    )


def build_spot_series(pages: DataFrame, ranges: DataFrame) -> DataFrame:
    """One price per hour from the pages of the requested days; the first seen wins.

    First means the least (page_date, fetched_at, page_id, row_pos).
    """
    days = date_spine(ranges).select(F.col("day").alias("page_date")).distinct()
    wanted = pages.join(days, "page_date", "left_semi")
    fetched = wanted.select("page_id", "fetched_at")
    rows = extract_spot_prices(wanted).join(fetched, "page_id", "inner")
    return (
        rows.groupBy("ts")
        .agg(F.min(F.struct("page_date", "fetched_at", "page_id", "row_pos", "price")).alias("first"))
        .select("ts", F.col("first.price").alias("price"), F.col("first.page_id").alias("page_id"),
                F.col("first.row_pos").alias("row_pos"))
    )


def page_vs_file_prices(page_series: DataFrame, file_series: DataFrame) -> DataFrame:
    """Hours where the scraped and the loaded series differ, with the side that lacks a price."""
    p = page_series.select("ts", F.col("price").alias("page_price"))
    f = file_series.select("ts", F.col("price").alias("file_price"))
    status = (
        F.when(F.col("file_price").isNull(), F.lit("only_pages"))
        .when(F.col("page_price").isNull(), F.lit("only_files"))
        .when(F.col("page_price") != F.col("file_price"), F.lit("differ"))
    )
    return (
        p.join(f, "ts", "full_outer")
        .withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("ts", "page_price", "file_price", "status")
    )
