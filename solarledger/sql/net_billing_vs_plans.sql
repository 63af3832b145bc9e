-- net_billing_vs_plans: reference result over the raw tables (DuckDB).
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
),
totals AS (
    SELECT report_id, CAST(sum(sum_p_plus) AS BIGINT) AS total_p_plus, CAST(sum(sum_p_minus) AS BIGINT) AS total_p_minus,
        CAST(sum(pv_generated) AS BIGINT) AS total_pv_generated, count(sum_p_plus) AS month_count
    FROM monthly GROUP BY report_id
),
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
),
inputs AS (
    SELECT t.*, r.tariff_date, CASE WHEN isnan(CAST(r.price_kwh AS DOUBLE)) THEN NULL ELSE r.price_kwh END AS price_kwh, CASE WHEN isnan(CAST(r.price_kw AS DOUBLE)) THEN NULL ELSE r.price_kw END AS price_kw, r.price_percent,
        CASE WHEN isnan(CAST(r.supplier_price AS DOUBLE)) THEN NULL ELSE r.supplier_price END AS supplier_price, CASE WHEN isnan(CAST(r.sell_price AS DOUBLE)) THEN NULL ELSE r.sell_price END AS sell_price,
        CASE WHEN isnan(CAST(r.plant_power AS DOUBLE)) THEN NULL ELSE r.plant_power END AS plant_power, r.plant_power AS raw_plant_power
    FROM totals t JOIN report_tariffs r USING (report_id)
),
b1 AS (
    SELECT *,
        round_even(least(total_p_plus, total_p_minus) * price_kwh * 100, 0) / 100 + 0.0 AS eu_kwh_plan,
        round_even(price_kw * plant_power * month_count * 100, 0) / 100 + 0.0 AS eu_kw_plan,
        greatest(0, total_p_plus - total_p_minus) AS missing_kwh_first,
        greatest(0, total_p_minus - total_p_plus) AS unused_kwh_first,
        CAST(total_p_minus * (100 - price_percent) AS DOUBLE) / 100 AS kept
    FROM inputs
),
b2 AS (
    SELECT *,
        abs(round_even(missing_kwh_first * supplier_price * 100, 0) / 100 + 0.0) AS eu_buy_first,
        round_even(unused_kwh_first * sell_price * 100, 0) / 100 + 0.0 AS eu_sell_first,
        CASE WHEN kept IS NOT NULL THEN CAST(trunc(greatest(0.0, total_p_plus - kept)) AS BIGINT) END AS missing_kwh_third,
        CASE WHEN kept IS NOT NULL THEN CAST(trunc(greatest(0.0, kept - total_p_plus)) AS BIGINT) END AS unused_kwh_third
    FROM b1
),
b3 AS (
    SELECT *,
        abs(round_even(missing_kwh_third * supplier_price * 100, 0) / 100 + 0.0) AS eu_buy_third,
        round_even(unused_kwh_third * sell_price * 100, 0) / 100 + 0.0 AS eu_sell_third
    FROM b2
),
b4 AS (
    SELECT *,
        round_even((eu_kwh_plan + eu_buy_first - eu_sell_first) * 100, 0) / 100 + 0.0 AS balance_first,
        round_even((eu_kw_plan + eu_buy_first - eu_sell_first) * 100, 0) / 100 + 0.0 AS balance_second,
        round_even((eu_buy_third - eu_sell_third) * 100, 0) / 100 + 0.0 AS balance_third
    FROM b3
),
balances AS (
    SELECT *,
        CASE WHEN balance_first < balance_second AND balance_first < balance_third THEN 1
             WHEN balance_second < balance_first AND balance_second < balance_third THEN 2
             WHEN balance_third < balance_first AND balance_third < balance_second THEN 3
             ELSE 0 END AS best_plan
    FROM b4
),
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
),
nb_monthly AS (
    SELECT report_id, CAST(date_trunc('month', ts) AS DATE) AS month,
        sum(value_exact) FILTER (WHERE energy_type = 'P+') AS v_in,
        sum(value_exact) FILTER (WHERE energy_type = 'P-') AS v_out,
        count(*) FILTER (WHERE price IS NULL) AS unpriced_rows
    FROM priced GROUP BY ALL
),
nb_total AS (
    SELECT report_id, sum(v_in) AS v_in, sum(v_out) AS v_out, sum(unpriced_rows) AS unpriced_rows FROM nb_monthly GROUP BY ALL
),
coverage AS (
    SELECT s.report_id, min(s.min_ts) AS user_start_date, max(s.max_ts) AS user_end_date,
        (SELECT min(ts) FROM series) AS start_date, (SELECT max(ts) FROM series) AS end_date
    FROM stats s WHERE s.month IS NOT NULL AND s.report_id IN (SELECT report_id FROM accepted) GROUP BY s.report_id
),
nb_rows AS (
    SELECT report_id, month,
        round_even(CAST(coalesce(v_in, 0) AS DOUBLE) * 100, 0) / 100 + 0.0 AS p_plus,
        round_even(-CAST(coalesce(v_out, 0) AS DOUBLE) * 100, 0) / 100 + 0.0 AS p_minus,
        CAST(unpriced_rows AS BIGINT) AS unpriced_rows, CAST(NULL AS DOUBLE) AS total_balance, CAST(NULL AS VARCHAR) AS verdict
    FROM nb_monthly
    UNION ALL
    SELECT report_id, CAST(NULL AS DATE) AS month, p_plus, p_minus, unpriced_rows,
        round_even((p_plus + p_minus) * 100, 0) / 100 + 0.0 AS total_balance,
        CASE WHEN round_even((p_plus + p_minus) * 100, 0) / 100 > 0 THEN 'pay'
             WHEN round_even((p_plus + p_minus) * 100, 0) / 100 < 0 THEN 'income' ELSE 'even' END AS verdict
    FROM (SELECT report_id,
            round_even(CAST(coalesce(v_in, 0) AS DOUBLE) * 100, 0) / 100 + 0.0 AS p_plus,
            round_even(-CAST(coalesce(v_out, 0) AS DOUBLE) * 100, 0) / 100 + 0.0 AS p_minus,
            CAST(unpriced_rows AS BIGINT) AS unpriced_rows
          FROM nb_total)
),
net_billing AS (
    SELECT n.*, c.user_start_date, c.user_end_date, c.start_date, c.end_date
    FROM nb_rows n JOIN coverage c USING (report_id)
    WHERE (SELECT count(*) FROM series) > 0
)
SELECT report_id, best_plan, best_balance, net_balance, unpriced_rows, CASE WHEN best_balance IS NULL THEN NULL ELSE difference_raw END AS difference, CASE WHEN best_balance IS NULL THEN NULL WHEN difference_raw < 0 THEN 'net_billing' WHEN difference_raw > 0 THEN 'plan' ELSE 'equal' END AS cheaper FROM (SELECT b.report_id, b.best_plan,
    CASE WHEN balance_first IS NULL AND balance_second IS NULL AND balance_third IS NULL THEN NULL
         ELSE least(coalesce(balance_first, 'infinity'::DOUBLE), coalesce(balance_second, 'infinity'::DOUBLE), coalesce(balance_third, 'infinity'::DOUBLE)) END AS best_balance,
    n.total_balance AS net_balance, n.unpriced_rows,
    round_even((n.total_balance - least(coalesce(balance_first, 'infinity'::DOUBLE), coalesce(balance_second, 'infinity'::DOUBLE), coalesce(balance_third, 'infinity'::DOUBLE))) * 100, 0) / 100 + 0.0 AS difference_raw
FROM balances b JOIN net_billing n ON n.report_id = b.report_id AND n.month IS NULL)
