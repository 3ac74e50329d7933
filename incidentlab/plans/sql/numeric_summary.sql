-- Distribution summary with population skewness and excess kurtosis.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
m AS (SELECT avg(hora) AS mu_hora, avg(mes) AS mu_mes, avg(anio) AS mu_anio, avg(latitud) AS mu_latitud, avg(longitud) AS mu_longitud, avg(tiempo_cierre_min) AS mu_tiempo_cierre_min FROM cleaned)
SELECT column_name, CAST(n AS BIGINT) AS n, mean, median, std, min, q1, q3, max,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN kurt END AS kurtosis
FROM (
  SELECT 'hora' AS column_name, count(hora) AS n, avg(hora) AS mean, quantile_cont(hora, 0.5) AS median, stddev_samp(hora) AS std, CAST(min(hora) AS DOUBLE) AS min, quantile_cont(hora, 0.25) AS q1, quantile_cont(hora, 0.75) AS q3, CAST(max(hora) AS DOUBLE) AS max, var_pop(hora) AS m2, avg(power(hora - m.mu_hora, 3)) AS m3, kurtosis_pop(hora) AS kurt FROM cleaned, m
  UNION ALL SELECT 'mes' AS column_name, count(mes) AS n, avg(mes) AS mean, quantile_cont(mes, 0.5) AS median, stddev_samp(mes) AS std, CAST(min(mes) AS DOUBLE) AS min, quantile_cont(mes, 0.25) AS q1, quantile_cont(mes, 0.75) AS q3, CAST(max(mes) AS DOUBLE) AS max, var_pop(mes) AS m2, avg(power(mes - m.mu_mes, 3)) AS m3, kurtosis_pop(mes) AS kurt FROM cleaned, m
  UNION ALL SELECT 'anio' AS column_name, count(anio) AS n, avg(anio) AS mean, quantile_cont(anio, 0.5) AS median, stddev_samp(anio) AS std, CAST(min(anio) AS DOUBLE) AS min, quantile_cont(anio, 0.25) AS q1, quantile_cont(anio, 0.75) AS q3, CAST(max(anio) AS DOUBLE) AS max, var_pop(anio) AS m2, avg(power(anio - m.mu_anio, 3)) AS m3, kurtosis_pop(anio) AS kurt FROM cleaned, m
  UNION ALL SELECT 'latitud' AS column_name, count(latitud) AS n, avg(latitud) AS mean, quantile_cont(latitud, 0.5) AS median, stddev_samp(latitud) AS std, CAST(min(latitud) AS DOUBLE) AS min, quantile_cont(latitud, 0.25) AS q1, quantile_cont(latitud, 0.75) AS q3, CAST(max(latitud) AS DOUBLE) AS max, var_pop(latitud) AS m2, avg(power(latitud - m.mu_latitud, 3)) AS m3, kurtosis_pop(latitud) AS kurt FROM cleaned, m
  UNION ALL SELECT 'longitud' AS column_name, count(longitud) AS n, avg(longitud) AS mean, quantile_cont(longitud, 0.5) AS median, stddev_samp(longitud) AS std, CAST(min(longitud) AS DOUBLE) AS min, quantile_cont(longitud, 0.25) AS q1, quantile_cont(longitud, 0.75) AS q3, CAST(max(longitud) AS DOUBLE) AS max, var_pop(longitud) AS m2, avg(power(longitud - m.mu_longitud, 3)) AS m3, kurtosis_pop(longitud) AS kurt FROM cleaned, m
  UNION ALL SELECT 'tiempo_cierre_min' AS column_name, count(tiempo_cierre_min) AS n, avg(tiempo_cierre_min) AS mean, quantile_cont(tiempo_cierre_min, 0.5) AS median, stddev_samp(tiempo_cierre_min) AS std, CAST(min(tiempo_cierre_min) AS DOUBLE) AS min, quantile_cont(tiempo_cierre_min, 0.25) AS q1, quantile_cont(tiempo_cierre_min, 0.75) AS q3, CAST(max(tiempo_cierre_min) AS DOUBLE) AS max, var_pop(tiempo_cierre_min) AS m2, avg(power(tiempo_cierre_min - m.mu_tiempo_cierre_min, 3)) AS m3, kurtosis_pop(tiempo_cierre_min) AS kurt FROM cleaned, m
)
