-- Upper IQR fence of minutes to close and the count above it.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
v AS (SELECT tiempo_cierre_min AS v FROM cleaned WHERE tiempo_cierre_min IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(*) AS n FROM v)
SELECT q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS fence, CAST(n AS BIGINT) AS n,
       CAST((SELECT count(*) FROM v WHERE v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers,
       100.0 * (SELECT count(*) FROM v WHERE v > q3 + 1.5 * (q3 - q1)) / n AS pct
FROM q
