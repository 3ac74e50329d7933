-- Rows equal to an earlier row and rows whose folio appeared earlier.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
r AS (SELECT count(*) AS c FROM cleaned GROUP BY folio, fecha_creacion, codigo_cierre, cierre_desc, hora, mes, anio, latitud, longitud, tipo_incidente_c4, incidente_c4, tipo_entrada, alcaldia_catalogo, dia_semana, franja, clas_con_f_alarma, tiempo_cierre_min, real),
f AS (SELECT count(*) AS c FROM cleaned GROUP BY folio)
SELECT CAST((SELECT coalesce(sum(c), 0) FROM r) AS BIGINT) AS rows,
       CAST((SELECT coalesce(sum(c - 1), 0) FROM r) AS BIGINT) AS repeated_rows,
       CAST((SELECT coalesce(sum(c - 1), 0) FROM f) AS BIGINT) AS repeated_folios
