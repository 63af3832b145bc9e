-- delete_reports: reference result over the raw tables (DuckDB).
SELECT report_id, owner_id, uploaded_at, path, description FROM meter_reports
WHERE report_id NOT IN (SELECT report_id FROM report_deletions)
