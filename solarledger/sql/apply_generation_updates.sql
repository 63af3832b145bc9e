-- apply_generation_updates: reference result over the raw tables (DuckDB).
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
monthly_base AS (
    SELECT s.report_id, s.month,
        CASE WHEN n_pp > 0 THEN CAST(round_even(coalesce(k_pp, 0), 0) AS BIGINT) END AS sum_p_plus,
        CASE WHEN n_pm > 0 THEN CAST(round_even(coalesce(k_pm, 0), 0) AS BIGINT) END AS sum_p_minus,
        CASE WHEN n_qp > 0 THEN CAST(round_even(coalesce(k_qp, 0), 0) AS BIGINT) END AS sum_q_plus,
        CASE WHEN n_qm > 0 THEN CAST(round_even(coalesce(k_qm, 0), 0) AS BIGINT) END AS sum_q_minus,
        CAST(0 AS BIGINT) AS pv_generated
    FROM stats s JOIN accepted a USING (report_id)
    WHERE s.month IS NOT NULL
),
gen AS (
    SELECT e.*, trim(e.value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS v,
        CASE WHEN trim(e.value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) IS NULL OR trim(e.value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) = '' THEN 'blank'
             WHEN regexp_matches(trim(e.value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '^[0-9]+$') AND TRY_CAST(trim(e.value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS BIGINT) IS NOT NULL THEN 'valid'
             WHEN regexp_matches(trim(e.value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '^-[0-9]+$') THEN 'negative'
             ELSE 'malformed' END AS kind,
        m.report_id IS NOT NULL AS matched
    FROM generation_entries e
    LEFT JOIN monthly_base m ON m.report_id = e.report_id AND m.month = e.month
),
winners AS (
    SELECT report_id, month, CAST(v AS BIGINT) AS pv_value FROM (
        SELECT *, row_number() OVER (PARTITION BY report_id, month ORDER BY seq DESC, entry_id DESC) AS rn
        FROM gen WHERE matched AND kind = 'valid') WHERE rn = 1
),
monthly AS (
    SELECT m.report_id, m.month, m.sum_p_plus, m.sum_p_minus, m.sum_q_plus, m.sum_q_minus,
        coalesce(w.pv_value, m.pv_generated) AS pv_generated
    FROM monthly_base m LEFT JOIN winners w USING (report_id, month)
)
SELECT * FROM monthly
