-- Columns of the cleaned table with nulls, most missing first.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
m AS (
  SELECT 'folio' AS column_name, count(*) - count(folio) AS nulls FROM cleaned
  UNION ALL SELECT 'fecha_creacion' AS column_name, count(*) - count(fecha_creacion) AS nulls FROM cleaned
  UNION ALL SELECT 'codigo_cierre' AS column_name, count(*) - count(codigo_cierre) AS nulls FROM cleaned
  UNION ALL SELECT 'cierre_desc' AS column_name, count(*) - count(cierre_desc) AS nulls FROM cleaned
  UNION ALL SELECT 'hora' AS column_name, count(*) - count(hora) AS nulls FROM cleaned
  UNION ALL SELECT 'mes' AS column_name, count(*) - count(mes) AS nulls FROM cleaned
  UNION ALL SELECT 'anio' AS column_name, count(*) - count(anio) AS nulls FROM cleaned
  UNION ALL SELECT 'latitud' AS column_name, count(*) - count(latitud) AS nulls FROM cleaned
  UNION ALL SELECT 'longitud' AS column_name, count(*) - count(longitud) AS nulls FROM cleaned
  UNION ALL SELECT 'tipo_incidente_c4' AS column_name, count(*) - count(tipo_incidente_c4) AS nulls FROM cleaned
  UNION ALL SELECT 'incidente_c4' AS column_name, count(*) - count(incidente_c4) AS nulls FROM cleaned
  UNION ALL SELECT 'tipo_entrada' AS column_name, count(*) - count(tipo_entrada) AS nulls FROM cleaned
  UNION ALL SELECT 'alcaldia_catalogo' AS column_name, count(*) - count(alcaldia_catalogo) AS nulls FROM cleaned
  UNION ALL SELECT 'dia_semana' AS column_name, count(*) - count(dia_semana) AS nulls FROM cleaned
  UNION ALL SELECT 'franja' AS column_name, count(*) - count(franja) AS nulls FROM cleaned
  UNION ALL SELECT 'clas_con_f_alarma' AS column_name, count(*) - count(clas_con_f_alarma) AS nulls FROM cleaned
  UNION ALL SELECT 'tiempo_cierre_min' AS column_name, count(*) - count(tiempo_cierre_min) AS nulls FROM cleaned
  UNION ALL SELECT 'real' AS column_name, count(*) - count(real) AS nulls FROM cleaned
), t AS (SELECT count(*) AS total FROM cleaned)
SELECT CAST(row_number() OVER (ORDER BY nulls DESC, column_name) AS INTEGER) AS rank, column_name,
       CAST(nulls AS BIGINT) AS nulls, round_even(100.0 * nulls / total, 2) AS pct
FROM m, t WHERE nulls > 0
