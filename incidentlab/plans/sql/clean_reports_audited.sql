-- Row counts before and after each standard cleaning step.
WITH c AS (
  SELECT count(*) AS c0,
         count(*) FILTER (WHERE codigo_cierre IS DISTINCT FROM 'D') AS c1,
         count(*) FILTER (WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022) AS c2
  FROM incident_reports
)
SELECT 'drop_closed_as_duplicate' AS step, 1 AS position, CAST(c0 AS BIGINT) AS rows_before, CAST(c1 AS BIGINT) AS rows_after FROM c
UNION ALL SELECT 'drop_before_year', 2, c1, c2 FROM c
UNION ALL SELECT 'build_target', 3, c2, c2 FROM c
