-- ingest_uploaded_files: reference result over the raw tables (DuckDB).
WITH file_lines AS (
    SELECT report_id, line_no, regexp_replace(text, '^\x{FEFF}', '') AS text,
        row_number() OVER (PARTITION BY report_id ORDER BY line_no) AS rn
    FROM report_file_lines WHERE trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) <> '' AND report_id IN (SELECT report_id FROM report_files)
),
raw AS (
    SELECT report_id, line_no, rn, regexp_extract_all(';' || text, ';("([^"]|"")*"|[^;]*)', 1) AS f FROM file_lines
),
cut AS (
    SELECT report_id, line_no, rn, len(f) AS n,
        len(list_filter(f, lambda x: x LIKE '"%' AND (length(x) - length(replace(x, '"', ''))) % 2 = 1)) > 0 AS unclosed,
        list_transform(f, lambda x: CASE WHEN x LIKE '"%"' AND length(x) > 1 THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM raw
),
head AS (
    SELECT report_id, n AS width, coalesce(list_position(f, 'Data, valanda'), 0) AS i_ts, coalesce(list_position(f, 'Energijos tipas'), 0) AS i_type,
        coalesce(list_position(f, 'Kiekis, kWh'), 0) AS i_kwh, coalesce(list_position(f, 'Leistinoji galia, kW'), 0) AS i_power
    FROM cut WHERE rn = 1
),
meter_lines_of_files AS (
    SELECT c.report_id, c.line_no, CASE WHEN i_ts > 0 THEN f[i_ts] END AS ts_text, CASE WHEN i_type > 0 THEN f[i_type] END AS energy_type,
        CASE WHEN i_kwh > 0 THEN f[i_kwh] END AS kwh_text, CASE WHEN i_power > 0 THEN f[i_power] END AS power_text,
        n > width OR unclosed AS broken
    FROM cut c JOIN head USING (report_id) WHERE rn > 1
),
file_faults AS (
    SELECT h.report_id, least(i_ts, i_type, i_kwh, i_power) = 0 AS missing_column, coalesce(bool_or(broken), false) AS broken
    FROM head h LEFT JOIN meter_lines_of_files USING (report_id) GROUP BY ALL
),
lines AS (
    SELECT l.*,
        trim(kwh_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS kwh_t,
        trim(power_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS power_t,
        CASE WHEN substr(ts_text, 17, 1) = ':' THEN substr(ts_text, 20) ELSE substr(ts_text, 17) END AS off_t,
        CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})$')
             THEN try_strptime(substr(ts_text, 1, 16) || ':' ||
                  CASE WHEN substr(ts_text, 17, 1) = ':' THEN substr(ts_text, 18, 2) ELSE '00' END,
                  '%Y-%m-%dT%H:%M:%S') END AS local_ts
    FROM meter_lines_of_files l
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
             WHEN f.missing_column THEN 'missing_column'
             WHEN f.broken THEN 'bad_line'
             WHEN p.bad_ts > 0 THEN 'bad_timestamp'
             WHEN p.bad_num > 0 THEN 'bad_number'
             WHEN p.lacking > 0 THEN 'missing_energy_type' END AS reason
    FROM report_files r LEFT JOIN per_report p USING (report_id) LEFT JOIN file_faults f USING (report_id)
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
)
SELECT s.report_id, s.reason IS NULL AS accepted, s.reason,
    CAST(coalesce(CASE WHEN s.reason IS NULL THEN p.lines END, 0) AS BIGINT) AS readings,
    CAST(coalesce((SELECT count(*) FROM monthly_base m WHERE m.report_id = s.report_id), 0) AS BIGINT) AS months,
    CAST(coalesce((SELECT sum(sum_p_plus) FROM monthly_base m WHERE m.report_id = s.report_id), 0) AS BIGINT) AS total_p_plus,
    CAST(coalesce((SELECT sum(sum_p_minus) FROM monthly_base m WHERE m.report_id = s.report_id), 0) AS BIGINT) AS total_p_minus
FROM status s LEFT JOIN per_report p USING (report_id)
