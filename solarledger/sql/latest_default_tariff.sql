-- latest_default_tariff: reference result over the raw tables (DuckDB).
SELECT tariff_id, tariff_date, price_kwh, price_kw, price_percent, supplier_price, supplier_price_day, supplier_price_night, sell_price, plant_power FROM default_tariffs
ORDER BY tariff_date DESC NULLS LAST, tariff_id DESC LIMIT 1
