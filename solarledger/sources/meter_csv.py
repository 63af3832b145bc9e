"""Uploaded meter report files (`;` CSV) turned into the `meter_lines` table.

Each file is resolved by its own header line, so files whose columns come in a
different order, carry extra columns or start with a byte-order mark all read
the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarledger.functions.joins import broadcast_within
from solarledger.functions.text import strip_ws
from solarledger.sources.text_lines import numbered_lines

# Header names of the meter report columns, as the grid operator writes them.
METER_HEADERS = {
    "ts_text": "Data, valanda",
    "energy_type": "Energijos tipas",
    "kwh_text": "Kiekis, kWh",
    "power_text": "Leistinoji galia, kW",
    "object_no": "Objekto numeris",
}
# Columns without which a file cannot be read.
REQUIRED = ("ts_text", "energy_type", "kwh_text", "power_text")

# A separator and the field after it: one wrapped in double quotes, or all up to the next separator.
FIELD = r';("(?:[^"]++|"")*+"(?=;|\z)|[^;]*)'


def split_fields(text: Column) -> Column:
    """The fields of a line as written, quotes included; a quoted field may hold separators."""
    quoted = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(FIELD), F.lit(1))
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ";"))


def field_value(field: Column) -> Column:
    """A field without the double quotes it is wrapped in; doubled quotes inside them mean one."""
    wrapped = field.rlike(r'(?s)^".*"\z') & ~is_unclosed(field)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(wrapped, inner).otherwise(field)


def is_unclosed(field: Column) -> Column:
    """Whether a field opens with a double quote that no other one closes."""
    n_quotes = F.length(field) - F.length(F.replace(field, F.lit('"'), F.lit("")))
    return field.startswith('"') & (n_quotes % 2 == 1)


def report_headers(file_lines: DataFrame, names: dict[str, str] = METER_HEADERS) -> DataFrame:
    """Each file's header: report_id, header_no, n_fields, missing_column and `places`, where its columns stand.

    The header is the first line that isn't blank, less a byte-order mark.  A name that stands twice
    means its first column; places count from 1 and are 0 for a column the file lacks.
    """
    first = file_lines.where(strip_ws("text") != "").groupBy("report_id").agg(F.min(F.struct("line_no", "text")).alias("header"))
    fields = F.transform(split_fields(F.regexp_replace("header.text", "^﻿", "")), field_value)
    places = F.struct(*[F.array_position("fields", name).cast("int").alias(column) for column, name in names.items()])
    found = first.select("report_id", F.col("header.line_no").alias("header_no"), fields.alias("fields"))
    return found.select("report_id", "header_no", F.size("fields").alias("n_fields"), places.alias("places")).withColumn(
        "missing_column", F.least(*[F.col(f"places.{column}") for column in REQUIRED]) == 0)


def meter_lines_of(file_lines: DataFrame, headers: DataFrame, n_files: int | None = None) -> DataFrame:
    """The lines after each file's header in the shape of `meter_lines`, and whether each is `broken`.

    Blank lines are skipped and fields missing at a line's end are NULL.  A line is broken if it has
    more fields than the header or an unclosed quote.  `n_files` bounds the rows of `headers`.
    """
    data = file_lines.join(broadcast_within(headers, n_files), "report_id").where(
        (F.col("line_no") > F.col("header_no")) & (strip_ws("text") != ""))
    split = data.withColumn("fields", split_fields(F.col("text")))

    def pick(column: str) -> Column:
        place = F.col(f"places.{column}")
        return field_value(F.get("fields", F.when(place > 0, place - 1))).alias(column)

    broken = (F.size("fields") > F.col("n_fields")) | F.exists("fields", is_unclosed)
    return split.select("report_id", "line_no", pick("object_no"), pick("ts_text"), pick("energy_type"),
                        pick("kwh_text"), pick("power_text"), broken.alias("broken"))


def read_report_files(spark: SparkSession, reports: DataFrame, uploads_root: str) -> DataFrame:
    """Every line (report_id, line_no, text) of the catalogued files; `reports.path` is relative to `uploads_root`."""
    root = uploads_root.rstrip("/")
    lines = numbered_lines(spark, root, recursive=True)
    path = F.substring_index(F.col("file_path"), root.split("://")[-1].rstrip("/") + "/", -1)
    return lines.withColumn("path", path).join(reports.select("report_id", "path"), "path").select(
        "report_id", "line_no", F.col("value").alias("text"))


def read_meter_csv(spark: SparkSession, reports: DataFrame, uploads_root: str) -> DataFrame:
    """The catalogued files' lines in the shape of `meter_lines`, with `broken` (see meter_lines_of)."""
    file_lines = read_report_files(spark, reports, uploads_root)
    return meter_lines_of(file_lines, report_headers(file_lines))
