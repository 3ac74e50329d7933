-- Training mean and population deviation (1 when zero) of numeric features.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
fit AS (SELECT * FROM cleaned WHERE NOT coalesce(right(folio, 1) IN ('0', '5'), false))
SELECT 'hora' AS column_name, avg(hora) AS mean, CASE WHEN coalesce(stddev_pop(hora), 0) = 0 THEN 1.0 ELSE stddev_pop(hora) END AS scale FROM fit
UNION ALL
SELECT 'mes' AS column_name, avg(mes) AS mean, CASE WHEN coalesce(stddev_pop(mes), 0) = 0 THEN 1.0 ELSE stddev_pop(mes) END AS scale FROM fit
UNION ALL
SELECT 'anio' AS column_name, avg(anio) AS mean, CASE WHEN coalesce(stddev_pop(anio), 0) = 0 THEN 1.0 ELSE stddev_pop(anio) END AS scale FROM fit
UNION ALL
SELECT 'latitud' AS column_name, avg(latitud) AS mean, CASE WHEN coalesce(stddev_pop(latitud), 0) = 0 THEN 1.0 ELSE stddev_pop(latitud) END AS scale FROM fit
UNION ALL
SELECT 'longitud' AS column_name, avg(longitud) AS mean, CASE WHEN coalesce(stddev_pop(longitud), 0) = 0 THEN 1.0 ELSE stddev_pop(longitud) END AS scale FROM fit
