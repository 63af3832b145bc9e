-- register_reports: reference result over the raw tables (DuckDB).
SELECT report_id, owner_id, uploaded_at, string_split(path, '/')[-1] AS file_name,
    trim(description, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS description,
    reason IS NULL AS valid, reason
FROM (SELECT *, CASE WHEN d IS NULL OR d = '' THEN 'missing_description' WHEN length(d) > 255 THEN 'description_too_long' END AS reason
      FROM (SELECT *, trim(description, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS d FROM meter_reports))
