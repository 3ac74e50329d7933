-- Count and share of each class, and the positive-to-negative ratio.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
k(real) AS (VALUES (0), (1)),
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE real = 0) AS n0,
             count(*) FILTER (WHERE real = 1) AS n1 FROM cleaned)
SELECT CAST(k.real AS TINYINT) AS real, CAST(CASE k.real WHEN 0 THEN n0 ELSE n1 END AS BIGINT) AS n,
       CASE WHEN total > 0 THEN CAST(CASE k.real WHEN 0 THEN n0 ELSE n1 END AS DOUBLE) / total END AS share,
       CASE WHEN n0 > 0 AND n1 > 0 THEN CAST(n1 AS DOUBLE) / n0 END AS ratio
FROM k, c
