-- uncatalogued_lines: reference result over the raw tables (DuckDB).
SELECT report_id, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM meter_lines WHERE report_id NOT IN (SELECT report_id FROM meter_reports) GROUP BY report_id
