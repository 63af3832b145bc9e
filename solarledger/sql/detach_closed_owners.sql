-- detach_closed_owners: reference result over the raw tables (DuckDB).
SELECT report_id, CASE WHEN owner_id IN (SELECT owner_id FROM owner_closures) THEN NULL ELSE owner_id END AS owner_id,
    uploaded_at, path, description FROM meter_reports
