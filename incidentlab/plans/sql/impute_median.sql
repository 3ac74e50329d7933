-- Training median of each numeric feature.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
fit AS (SELECT * FROM cleaned WHERE NOT coalesce(right(folio, 1) IN ('0', '5'), false))
SELECT 'hora' AS column_name, CAST(quantile_cont(hora, 0.5) AS DOUBLE) AS fill_value FROM fit
UNION ALL
SELECT 'mes' AS column_name, CAST(quantile_cont(mes, 0.5) AS DOUBLE) AS fill_value FROM fit
UNION ALL
SELECT 'anio' AS column_name, CAST(quantile_cont(anio, 0.5) AS DOUBLE) AS fill_value FROM fit
UNION ALL
SELECT 'latitud' AS column_name, CAST(quantile_cont(latitud, 0.5) AS DOUBLE) AS fill_value FROM fit
UNION ALL
SELECT 'longitud' AS column_name, CAST(quantile_cont(longitud, 0.5) AS DOUBLE) AS fill_value FROM fit
UNION ALL
SELECT 'tiempo_cierre_min' AS column_name, CAST(quantile_cont(tiempo_cierre_min, 0.5) AS DOUBLE) AS fill_value FROM fit
