-- The report table, every row unchanged.
SELECT * FROM incident_reports
