-- Minutes to close capped at 1.2 times the upper IQR fence.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
q AS (SELECT 1.2 * (quantile_cont(tiempo_cierre_min, 0.75) + 1.5 * (quantile_cont(tiempo_cierre_min, 0.75)
             - quantile_cont(tiempo_cierre_min, 0.25))) AS cap FROM cleaned)
SELECT folio, tiempo_cierre_min,
       CASE WHEN tiempo_cierre_min > cap THEN cap ELSE tiempo_cierre_min END AS clipped
FROM cleaned, q
