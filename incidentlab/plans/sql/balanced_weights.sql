-- Class-balanced weights of the training rows.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
fit AS (SELECT * FROM cleaned WHERE NOT coalesce(right(folio, 1) IN ('0', '5'), false)),
c AS (SELECT real, count(*) AS n FROM fit GROUP BY real),
t AS (SELECT sum(n) AS total, count(*) AS k FROM c)
SELECT CAST(real AS TINYINT) AS real, CAST(n AS BIGINT) AS n, CAST(total AS DOUBLE) / (k * n) AS weight FROM c, t
