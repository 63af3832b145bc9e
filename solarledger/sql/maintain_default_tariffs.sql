-- maintain_default_tariffs: reference result over the raw tables (DuckDB).
WITH RECURSIVE ordered_changes AS (
    SELECT *, row_number() OVER (PARTITION BY tariff_id ORDER BY seq, change_id) AS step,
        tariff_date IS NOT NULL AND coalesce(isfinite(price_kwh), false) AND coalesce(isfinite(price_kw), false)
        AND coalesce(isfinite(CAST(price_percent AS DOUBLE)), false) AND coalesce(isfinite(supplier_price), false)
        AND coalesce(isfinite(supplier_price_day), false) AND coalesce(isfinite(supplier_price_night), false)
        AND coalesce(isfinite(sell_price), false) AND coalesce(isfinite(plant_power), false) AS fields_ok
    FROM tariff_changes
),
ids AS (SELECT tariff_id FROM default_tariffs UNION SELECT tariff_id FROM tariff_changes),
applied AS (
    -- Step 0 is the catalogue as given; step k applies the k-th change of the id.
    SELECT i.tariff_id, 0 AS step, d.tariff_id IS NOT NULL AS present,
        d.tariff_date, d.price_kwh, d.price_kw, d.price_percent, d.supplier_price, d.supplier_price_day,
        d.supplier_price_night, d.sell_price, d.plant_power
    FROM ids i LEFT JOIN default_tariffs d USING (tariff_id)
    UNION ALL
    SELECT a.tariff_id, c.step,
        CASE WHEN c.action = 'insert' AND NOT a.present AND c.fields_ok THEN true
             WHEN c.action = 'delete' AND a.present THEN false ELSE a.present END,
        CASE WHEN (c.action = 'insert' AND NOT a.present AND c.fields_ok) OR (c.action = 'update' AND a.present AND c.fields_ok) THEN c.tariff_date ELSE a.tariff_date END,
        CASE WHEN (c.action = 'insert' AND NOT a.present AND c.fields_ok) OR (c.action = 'update' AND a.present AND c.fields_ok) THEN c.price_kwh ELSE a.price_kwh END,
        CASE WHEN (c.action = 'insert' AND NOT a.present AND c.fields_ok) OR (c.action = 'update' AND a.present AND c.fields_ok) THEN c.price_kw ELSE a.price_kw END,
        CASE WHEN (c.action = 'insert' AND NOT a.present AND c.fields_ok) OR (c.action = 'update' AND a.present AND c.fields_ok) THEN c.price_percent ELSE a.price_percent END,
        CASE WHEN (c.action = 'insert' AND NOT a.present AND c.fields_ok) OR (c.action = 'update' AND a.present AND c.fields_ok) THEN c.supplier_price ELSE a.supplier_price END,
        CASE WHEN (c.action = 'insert' AND NOT a.present AND c.fields_ok) OR (c.action = 'update' AND a.present AND c.fields_ok) THEN c.supplier_price_day ELSE a.supplier_price_day END,
        CASE WHEN (c.action = 'insert' AND NOT a.present AND c.fields_ok) OR (c.action = 'update' AND a.present AND c.fields_ok) THEN c.supplier_price_night ELSE a.supplier_price_night END,
        CASE WHEN (c.action = 'insert' AND NOT a.present AND c.fields_ok) OR (c.action = 'update' AND a.present AND c.fields_ok) THEN c.sell_price ELSE a.sell_price END,
        CASE WHEN (c.action = 'insert' AND NOT a.present AND c.fields_ok) OR (c.action = 'update' AND a.present AND c.fields_ok) THEN c.plant_power ELSE a.plant_power END
    FROM applied a JOIN ordered_changes c ON c.tariff_id = a.tariff_id AND c.step = a.step + 1
),
maintained AS (
    SELECT tariff_id, tariff_date, price_kwh, price_kw, price_percent, supplier_price, supplier_price_day,
        supplier_price_night, sell_price, plant_power
    FROM (SELECT *, row_number() OVER (PARTITION BY tariff_id ORDER BY step DESC) AS rn FROM applied)
    WHERE rn = 1 AND present
)
SELECT * FROM maintained
