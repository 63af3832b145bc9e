-- assign_default_tariff: reference result over the raw tables (DuckDB).
WITH lines AS (
    SELECT l.*,
        trim(kwh_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS kwh_t,
        trim(power_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS power_t,
        CASE WHEN substr(ts_text, 17, 1) = ':' THEN substr(ts_text, 20) ELSE substr(ts_text, 17) END AS off_t,
        CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})$')
             THEN try_strptime(substr(ts_text, 1, 16) || ':' ||
                  CASE WHEN substr(ts_text, 17, 1) = ':' THEN substr(ts_text, 18, 2) ELSE '00' END,
                  '%Y-%m-%dT%H:%M:%S') END AS local_ts
    FROM meter_lines l
),
parsed AS (
    SELECT *,
        timezone('Europe/Vilnius', timezone('UTC', local_ts - to_minutes(
            CASE WHEN off_t = 'Z' THEN 0
                 ELSE (CASE WHEN substr(off_t, 1, 1) = '-' THEN -1 ELSE 1 END) *
                      (TRY_CAST(substr(off_t, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(off_t, 5, 2) AS INTEGER)) END))) AS ts,
        CASE WHEN regexp_matches(kwh_t, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(kwh_t AS DECIMAL(14,4)) END AS kwh,
        (kwh_t IS NULL OR kwh_t = '' OR regexp_matches(kwh_t, '^-?[0-9]+(\.[0-9]+)?$'))
            AND coalesce(regexp_matches(power_t, '^-?[0-9]+(\.[0-9]+)?$'), false) AS number_ok,
        CASE WHEN coalesce(regexp_matches(power_t, '^-?[0-9]+(\.[0-9]+)?$'), false)
             THEN CAST(trunc(TRY_CAST(power_t AS DECIMAL(38,6))) AS INTEGER) END AS power_kw
    FROM lines
),
parsed_m AS (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM parsed),
stats AS (
    SELECT report_id, month, count(*) AS lines,
        count(*) FILTER (WHERE ts IS NULL) AS bad_ts,
        count(*) FILTER (WHERE NOT number_ok) AS bad_num,
        min(ts) AS min_ts, max(ts) AS max_ts,
        count(*) FILTER (WHERE energy_type = 'P+') AS n_pp, sum(kwh) FILTER (WHERE energy_type = 'P+') AS k_pp,
        count(*) FILTER (WHERE energy_type = 'P-') AS n_pm, sum(kwh) FILTER (WHERE energy_type = 'P-') AS k_pm,
        count(*) FILTER (WHERE energy_type = 'Q+') AS n_qp, sum(kwh) FILTER (WHERE energy_type = 'Q+') AS k_qp,
        count(*) FILTER (WHERE energy_type = 'Q-') AS n_qm, sum(kwh) FILTER (WHERE energy_type = 'Q-') AS k_qm
    FROM parsed_m GROUP BY report_id, month
),
per_report AS (
    SELECT report_id, sum(lines) AS lines, sum(bad_ts) AS bad_ts, sum(bad_num) AS bad_num,
        count(*) FILTER (WHERE month IS NOT NULL AND least(n_pp, n_pm, n_qp, n_qm) = 0) AS lacking
    FROM stats GROUP BY report_id
),
status AS (
    SELECT r.report_id,
        CASE WHEN coalesce(p.lines, 0) = 0 THEN 'empty'
             WHEN p.bad_ts > 0 THEN 'bad_timestamp'
             WHEN p.bad_num > 0 THEN 'bad_number'
             WHEN p.lacking > 0 THEN 'missing_energy_type' END AS reason
    FROM meter_reports r LEFT JOIN per_report p USING (report_id)
),
accepted AS (SELECT report_id FROM status WHERE reason IS NULL),
latest AS (
    SELECT * FROM default_tariffs ORDER BY tariff_date DESC NULLS LAST, tariff_id DESC LIMIT 1
),
now_ts AS (SELECT max(uploaded_at) AS now FROM meter_reports),
snapshots AS (
    SELECT a.report_id,
        CASE WHEN l.tariff_id IS NULL THEN CAST(timezone('UTC', n.now) AS DATE) ELSE l.tariff_date END AS tariff_date,
        CASE WHEN l.tariff_id IS NULL THEN 0.0 ELSE l.price_kwh END AS price_kwh,
        CASE WHEN l.tariff_id IS NULL THEN 0.0 ELSE l.price_kw END AS price_kw,
        CASE WHEN l.tariff_id IS NULL THEN 0 ELSE l.price_percent END AS price_percent,
        CASE WHEN l.tariff_id IS NULL THEN 0.0 ELSE l.supplier_price END AS supplier_price,
        CASE WHEN l.tariff_id IS NULL THEN 0.0 ELSE l.supplier_price_day END AS supplier_price_day,
        CASE WHEN l.tariff_id IS NULL THEN 0.0 ELSE l.supplier_price_night END AS supplier_price_night,
        CASE WHEN l.tariff_id IS NULL THEN 0.0 ELSE l.sell_price END AS sell_price,
        CASE WHEN l.tariff_id IS NULL THEN 0.0 ELSE l.plant_power END AS plant_power,
        n.now AS updated_at
    FROM accepted a CROSS JOIN now_ts n LEFT JOIN latest l ON true
),
edits AS (
    SELECT e.*,
        CASE WHEN NOT (coalesce(isfinite(CAST(price_kwh AS DOUBLE)), false) AND coalesce(isfinite(CAST(price_kw AS DOUBLE)), false) AND coalesce(isfinite(CAST(price_percent AS DOUBLE)), false) AND coalesce(isfinite(CAST(supplier_price AS DOUBLE)), false) AND coalesce(isfinite(CAST(sell_price AS DOUBLE)), false) AND coalesce(isfinite(CAST(plant_power AS DOUBLE)), false)) THEN 'missing_term'
             WHEN plant_power < 0 THEN 'negative_plant_power'
             WHEN e.report_id NOT IN (SELECT report_id FROM accepted) THEN 'unknown_report' END AS reason
    FROM tariff_edits e
),
last_edit AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY seq DESC, edit_id DESC) AS rn
        FROM edits WHERE reason IS NULL) WHERE rn = 1
),
report_tariffs AS (
    SELECT s.report_id, s.tariff_date,
        CASE WHEN e.edit_id IS NOT NULL THEN e.price_kwh ELSE s.price_kwh END AS price_kwh,
        CASE WHEN e.edit_id IS NOT NULL THEN e.price_kw ELSE s.price_kw END AS price_kw,
        CASE WHEN e.edit_id IS NOT NULL THEN e.price_percent ELSE s.price_percent END AS price_percent,
        CASE WHEN e.edit_id IS NOT NULL THEN e.supplier_price ELSE s.supplier_price END AS supplier_price,
        s.supplier_price_day,
        s.supplier_price_night,
        CASE WHEN e.edit_id IS NOT NULL THEN e.sell_price ELSE s.sell_price END AS sell_price,
        CASE WHEN e.edit_id IS NOT NULL THEN e.plant_power ELSE s.plant_power END AS plant_power,
        CASE WHEN e.edit_id IS NOT NULL THEN e.edited_at ELSE s.updated_at END AS updated_at,
        e.edit_id
    FROM snapshots s LEFT JOIN last_edit e USING (report_id)
)
SELECT report_id, tariff_date, price_kwh, price_kw, price_percent, supplier_price, supplier_price_day, supplier_price_night, sell_price, plant_power, updated_at FROM snapshots
