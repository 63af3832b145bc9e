-- validate_default_tariffs: reference result over the raw tables (DuckDB).
SELECT change_id, tariff_id, ok AS valid, CASE WHEN NOT ok THEN 'missing_field' END AS reason
FROM (SELECT *, tariff_date IS NOT NULL AND coalesce(isfinite(CAST(price_kwh AS DOUBLE)), false) AND coalesce(isfinite(CAST(price_kw AS DOUBLE)), false) AND coalesce(isfinite(CAST(price_percent AS DOUBLE)), false) AND coalesce(isfinite(CAST(supplier_price AS DOUBLE)), false) AND coalesce(isfinite(CAST(supplier_price_day AS DOUBLE)), false) AND coalesce(isfinite(CAST(supplier_price_night AS DOUBLE)), false) AND coalesce(isfinite(CAST(sell_price AS DOUBLE)), false) AND coalesce(isfinite(CAST(plant_power AS DOUBLE)), false) AS ok FROM tariff_changes WHERE action IN ('insert', 'update'))
