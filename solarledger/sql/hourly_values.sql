-- hourly_values: reference result over the raw tables (DuckDB).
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
spot_lines AS (
    SELECT p.*, trim(date_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS d_t, trim(price_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS p_t FROM price_files p
),
spot_read AS (
    SELECT *,
        CASE WHEN regexp_matches(d_t, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
             THEN try_strptime(d_t, '%Y-%m-%d %H:%M:%S') END AS ts0,
        CASE WHEN regexp_matches(p_t, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(p_t AS DECIMAL(12,4)) END AS price0,
        coalesce(regexp_matches(d_t, '(Z|[+-]\d{2}:\d{2})$') OR regexp_matches(d_t, '(?i)^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(z|[+-]\d{2}(:?\d{2})?|utc|gmt|[a-z]+/[a-z_]+)$'), false) AS zoned
    FROM spot_lines
),
spot_checked AS (
    SELECT *, CASE WHEN zoned THEN 'offset' WHEN ts0 IS NULL THEN 'bad_timestamp' WHEN price0 IS NULL THEN 'bad_price' END AS reason
    FROM spot_read
),
valid_spot AS (SELECT file_path, loaded_at, line_no, ts0 AS ts, price0 AS price FROM spot_checked WHERE reason IS NULL),
series AS (
    SELECT ts, price, file_path FROM (
        SELECT *, row_number() OVER (PARTITION BY ts ORDER BY loaded_at, file_path, line_no, price) AS rn FROM valid_spot)
    WHERE rn = 1
),
readings AS (
    SELECT report_id, line_no, ts, energy_type, kwh, power_kw FROM parsed WHERE report_id IN (SELECT report_id FROM accepted)
),
priced AS (
    SELECT r.*, s.price, r.kwh * s.price * 0.001 AS value_exact
    FROM readings r LEFT JOIN series s USING (ts)
    WHERE r.energy_type IN ('P+', 'P-')
)
SELECT report_id, line_no, ts, energy_type, kwh, price, CAST(value_exact AS DOUBLE) AS value_eur FROM priced
