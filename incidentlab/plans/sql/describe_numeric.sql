-- count, mean, sample std, min, quartiles and max of numeric columns and target.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
)
SELECT column_name, CAST(count AS BIGINT) AS count, mean, std, min, q25, q50, q75, max FROM (
  SELECT 'hora' AS column_name, count(hora) AS count, avg(hora) AS mean, stddev_samp(hora) AS std, CAST(min(hora) AS DOUBLE) AS min, quantile_cont(hora, 0.25) AS q25, quantile_cont(hora, 0.5) AS q50, quantile_cont(hora, 0.75) AS q75, CAST(max(hora) AS DOUBLE) AS max FROM cleaned
  UNION ALL SELECT 'mes' AS column_name, count(mes) AS count, avg(mes) AS mean, stddev_samp(mes) AS std, CAST(min(mes) AS DOUBLE) AS min, quantile_cont(mes, 0.25) AS q25, quantile_cont(mes, 0.5) AS q50, quantile_cont(mes, 0.75) AS q75, CAST(max(mes) AS DOUBLE) AS max FROM cleaned
  UNION ALL SELECT 'anio' AS column_name, count(anio) AS count, avg(anio) AS mean, stddev_samp(anio) AS std, CAST(min(anio) AS DOUBLE) AS min, quantile_cont(anio, 0.25) AS q25, quantile_cont(anio, 0.5) AS q50, quantile_cont(anio, 0.75) AS q75, CAST(max(anio) AS DOUBLE) AS max FROM cleaned
  UNION ALL SELECT 'latitud' AS column_name, count(latitud) AS count, avg(latitud) AS mean, stddev_samp(latitud) AS std, CAST(min(latitud) AS DOUBLE) AS min, quantile_cont(latitud, 0.25) AS q25, quantile_cont(latitud, 0.5) AS q50, quantile_cont(latitud, 0.75) AS q75, CAST(max(latitud) AS DOUBLE) AS max FROM cleaned
  UNION ALL SELECT 'longitud' AS column_name, count(longitud) AS count, avg(longitud) AS mean, stddev_samp(longitud) AS std, CAST(min(longitud) AS DOUBLE) AS min, quantile_cont(longitud, 0.25) AS q25, quantile_cont(longitud, 0.5) AS q50, quantile_cont(longitud, 0.75) AS q75, CAST(max(longitud) AS DOUBLE) AS max FROM cleaned
  UNION ALL SELECT 'tiempo_cierre_min' AS column_name, count(tiempo_cierre_min) AS count, avg(tiempo_cierre_min) AS mean, stddev_samp(tiempo_cierre_min) AS std, CAST(min(tiempo_cierre_min) AS DOUBLE) AS min, quantile_cont(tiempo_cierre_min, 0.25) AS q25, quantile_cont(tiempo_cierre_min, 0.5) AS q50, quantile_cont(tiempo_cierre_min, 0.75) AS q75, CAST(max(tiempo_cierre_min) AS DOUBLE) AS max FROM cleaned
  UNION ALL SELECT 'real' AS column_name, count(real) AS count, avg(real) AS mean, stddev_samp(real) AS std, CAST(min(real) AS DOUBLE) AS min, quantile_cont(real, 0.25) AS q25, quantile_cont(real, 0.5) AS q50, quantile_cont(real, 0.75) AS q75, CAST(max(real) AS DOUBLE) AS max FROM cleaned
)
