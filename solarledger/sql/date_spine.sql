-- date_spine: reference result over the raw tables (DuckDB).
SELECT range_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
FROM (SELECT range_id,
        CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
        CASE WHEN regexp_matches(end_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
      FROM fetch_ranges)
WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
