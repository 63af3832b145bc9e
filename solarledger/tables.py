"""Input and stored table schemas, and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarledger.functions.joins import broadcast_within

TARIFF_TERMS = (
    "price_kwh", "price_kw", "price_percent", "supplier_price",
    "supplier_price_day", "supplier_price_night", "sell_price", "plant_power",
)
# Terms an owner may edit on a report's own tariff.
EDITABLE_TERMS = ("price_kwh", "price_kw", "price_percent", "supplier_price", "sell_price", "plant_power")

_TERMS_DDL = (
    "price_kwh DOUBLE, price_kw DOUBLE, price_percent INT, supplier_price DOUBLE, "
    "supplier_price_day DOUBLE, supplier_price_night DOUBLE, sell_price DOUBLE, plant_power DOUBLE"
)

INPUT_SCHEMAS = {
    "meter_lines": "report_id BIGINT, line_no INT, object_no STRING, ts_text STRING, "
                   "energy_type STRING, kwh_text STRING, power_text STRING",
    "meter_reports": "report_id BIGINT, owner_id BIGINT, uploaded_at TIMESTAMP, path STRING, description STRING",
    "generation_entries": "entry_id BIGINT, report_id BIGINT, month DATE, value STRING, seq BIGINT, "
                          "entered_at TIMESTAMP",
    "tariff_edits": "edit_id BIGINT, report_id BIGINT, seq BIGINT, price_kwh DOUBLE, price_kw DOUBLE, "
                    "price_percent INT, supplier_price DOUBLE, sell_price DOUBLE, plant_power DOUBLE, "
                    "edited_at TIMESTAMP",
    "default_tariffs": f"tariff_id BIGINT, tariff_date DATE, {_TERMS_DDL}",
    "tariff_changes": f"change_id BIGINT, seq BIGINT, action STRING, tariff_id BIGINT, tariff_date DATE, {_TERMS_DDL}",
    "price_files": "file_path STRING, loaded_at TIMESTAMP, line_no INT, date_text STRING, price_text STRING",
    "price_pages": "page_id BIGINT, page_date DATE, fetched_at TIMESTAMP, html STRING",
    "fetch_ranges": "range_id BIGINT, start_date STRING, end_date STRING",
    "report_deletions": "report_id BIGINT, requested_at TIMESTAMP",
    "owner_closures": "owner_id BIGINT, closed_at TIMESTAMP",
    "report_files": "report_id BIGINT, owner_id BIGINT, uploaded_at TIMESTAMP, path STRING, description STRING",
    "report_file_lines": "report_id BIGINT, line_no INT, text STRING",
    "tariff_history": f"version_id BIGINT, tariff_id BIGINT, tariff_date DATE, {_TERMS_DDL}, entered_at TIMESTAMP, "
                      "removed_at TIMESTAMP",
}

STORED_SCHEMAS = {
    "readings": "report_id BIGINT, line_no INT, ts TIMESTAMP_NTZ, energy_type STRING, kwh DECIMAL(14,4), "
                "power_kw INT",
    "monthly": "report_id BIGINT, month DATE, sum_p_plus BIGINT, sum_p_minus BIGINT, sum_q_plus BIGINT, "
               "sum_q_minus BIGINT, pv_generated BIGINT",
    "report_tariffs": f"report_id BIGINT, tariff_date DATE, {_TERMS_DDL}, updated_at TIMESTAMP",
    "tariffs": f"tariff_id BIGINT, tariff_date DATE, {_TERMS_DDL}",
    "reports": "report_id BIGINT, owner_id BIGINT, uploaded_at TIMESTAMP, path STRING, description STRING",
    "spot": "ts TIMESTAMP_NTZ, price DECIMAL(12,4), file_path STRING",
}


class Inputs:
    """The raw tables of one batch, read from `<base_dir>/<name>.parquet` with fixed schemas.

    Row counts of the catalogue-sized tables are taken once (from Parquet footers) and
    serve as proven upper bounds for broadcast decisions.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))
        return self._frames[name]

    def rows(self, name: str) -> int:
        if name not in self._rows:
            self._rows[name] = self.table(name).count()
        return self._rows[name]

    def without_reports(self, requests: str) -> Inputs:
        """These tables without any row of the reports that the table `requests` names."""
        left = Inputs(self.spark, self.base_dir)
        gone = broadcast_within(self.table(requests).select("report_id").distinct(), self.rows(requests))
        for name in ("meter_reports", "meter_lines", "generation_entries", "tariff_edits"):
            left._frames[name] = self.table(name).join(gone, "report_id", "left_anti").select(*self.table(name).columns)
            if name != "meter_lines":
                left._rows[name] = self.rows(name)
        return left

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
