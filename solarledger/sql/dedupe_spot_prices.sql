-- dedupe_spot_prices: reference result over the raw tables (DuckDB).
WITH spot_lines AS (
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
)
SELECT file_path, ts, price, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, ts ORDER BY line_no, price) AS rn FROM valid_spot) WHERE rn = 1
