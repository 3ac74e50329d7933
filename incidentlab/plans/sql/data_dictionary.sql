-- Type, null counts, range and distinct values of every cleaned column.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, CAST(non_null AS BIGINT) AS non_null,
       CAST(nulls AS BIGINT) AS nulls, min_value, max_value, CAST(distinct_values AS BIGINT) AS distinct_values
FROM (
  SELECT 1 AS position, 'folio' AS column_name, 'string' AS data_type, count(folio) AS non_null, count(*) - count(folio) AS nulls, CAST(min(folio) AS VARCHAR) AS min_value, CAST(max(folio) AS VARCHAR) AS max_value, count(DISTINCT folio) AS distinct_values FROM cleaned
  UNION ALL SELECT 2 AS position, 'fecha_creacion' AS column_name, 'timestamp_ntz' AS data_type, count(fecha_creacion) AS non_null, count(*) - count(fecha_creacion) AS nulls, CAST(min(fecha_creacion) AS VARCHAR) AS min_value, CAST(max(fecha_creacion) AS VARCHAR) AS max_value, count(DISTINCT fecha_creacion) AS distinct_values FROM cleaned
  UNION ALL SELECT 3 AS position, 'codigo_cierre' AS column_name, 'string' AS data_type, count(codigo_cierre) AS non_null, count(*) - count(codigo_cierre) AS nulls, CAST(min(codigo_cierre) AS VARCHAR) AS min_value, CAST(max(codigo_cierre) AS VARCHAR) AS max_value, count(DISTINCT codigo_cierre) AS distinct_values FROM cleaned
  UNION ALL SELECT 4 AS position, 'cierre_desc' AS column_name, 'string' AS data_type, count(cierre_desc) AS non_null, count(*) - count(cierre_desc) AS nulls, CAST(min(cierre_desc) AS VARCHAR) AS min_value, CAST(max(cierre_desc) AS VARCHAR) AS max_value, count(DISTINCT cierre_desc) AS distinct_values FROM cleaned
  UNION ALL SELECT 5 AS position, 'hora' AS column_name, 'int' AS data_type, count(hora) AS non_null, count(*) - count(hora) AS nulls, CAST(min(hora) AS VARCHAR) AS min_value, CAST(max(hora) AS VARCHAR) AS max_value, count(DISTINCT hora) AS distinct_values FROM cleaned
  UNION ALL SELECT 6 AS position, 'mes' AS column_name, 'int' AS data_type, count(mes) AS non_null, count(*) - count(mes) AS nulls, CAST(min(mes) AS VARCHAR) AS min_value, CAST(max(mes) AS VARCHAR) AS max_value, count(DISTINCT mes) AS distinct_values FROM cleaned
  UNION ALL SELECT 7 AS position, 'anio' AS column_name, 'int' AS data_type, count(anio) AS non_null, count(*) - count(anio) AS nulls, CAST(min(anio) AS VARCHAR) AS min_value, CAST(max(anio) AS VARCHAR) AS max_value, count(DISTINCT anio) AS distinct_values FROM cleaned
  UNION ALL SELECT 8 AS position, 'latitud' AS column_name, 'double' AS data_type, count(latitud) AS non_null, count(*) - count(latitud) AS nulls, CAST(min(latitud) AS VARCHAR) AS min_value, CAST(max(latitud) AS VARCHAR) AS max_value, count(DISTINCT latitud) AS distinct_values FROM cleaned
  UNION ALL SELECT 9 AS position, 'longitud' AS column_name, 'double' AS data_type, count(longitud) AS non_null, count(*) - count(longitud) AS nulls, CAST(min(longitud) AS VARCHAR) AS min_value, CAST(max(longitud) AS VARCHAR) AS max_value, count(DISTINCT longitud) AS distinct_values FROM cleaned
  UNION ALL SELECT 10 AS position, 'tipo_incidente_c4' AS column_name, 'string' AS data_type, count(tipo_incidente_c4) AS non_null, count(*) - count(tipo_incidente_c4) AS nulls, CAST(min(tipo_incidente_c4) AS VARCHAR) AS min_value, CAST(max(tipo_incidente_c4) AS VARCHAR) AS max_value, count(DISTINCT tipo_incidente_c4) AS distinct_values FROM cleaned
  UNION ALL SELECT 11 AS position, 'incidente_c4' AS column_name, 'string' AS data_type, count(incidente_c4) AS non_null, count(*) - count(incidente_c4) AS nulls, CAST(min(incidente_c4) AS VARCHAR) AS min_value, CAST(max(incidente_c4) AS VARCHAR) AS max_value, count(DISTINCT incidente_c4) AS distinct_values FROM cleaned
  UNION ALL SELECT 12 AS position, 'tipo_entrada' AS column_name, 'string' AS data_type, count(tipo_entrada) AS non_null, count(*) - count(tipo_entrada) AS nulls, CAST(min(tipo_entrada) AS VARCHAR) AS min_value, CAST(max(tipo_entrada) AS VARCHAR) AS max_value, count(DISTINCT tipo_entrada) AS distinct_values FROM cleaned
  UNION ALL SELECT 13 AS position, 'alcaldia_catalogo' AS column_name, 'string' AS data_type, count(alcaldia_catalogo) AS non_null, count(*) - count(alcaldia_catalogo) AS nulls, CAST(min(alcaldia_catalogo) AS VARCHAR) AS min_value, CAST(max(alcaldia_catalogo) AS VARCHAR) AS max_value, count(DISTINCT alcaldia_catalogo) AS distinct_values FROM cleaned
  UNION ALL SELECT 14 AS position, 'dia_semana' AS column_name, 'string' AS data_type, count(dia_semana) AS non_null, count(*) - count(dia_semana) AS nulls, CAST(min(dia_semana) AS VARCHAR) AS min_value, CAST(max(dia_semana) AS VARCHAR) AS max_value, count(DISTINCT dia_semana) AS distinct_values FROM cleaned
  UNION ALL SELECT 15 AS position, 'franja' AS column_name, 'string' AS data_type, count(franja) AS non_null, count(*) - count(franja) AS nulls, CAST(min(franja) AS VARCHAR) AS min_value, CAST(max(franja) AS VARCHAR) AS max_value, count(DISTINCT franja) AS distinct_values FROM cleaned
  UNION ALL SELECT 16 AS position, 'clas_con_f_alarma' AS column_name, 'string' AS data_type, count(clas_con_f_alarma) AS non_null, count(*) - count(clas_con_f_alarma) AS nulls, CAST(min(clas_con_f_alarma) AS VARCHAR) AS min_value, CAST(max(clas_con_f_alarma) AS VARCHAR) AS max_value, count(DISTINCT clas_con_f_alarma) AS distinct_values FROM cleaned
  UNION ALL SELECT 17 AS position, 'tiempo_cierre_min' AS column_name, 'double' AS data_type, count(tiempo_cierre_min) AS non_null, count(*) - count(tiempo_cierre_min) AS nulls, CAST(min(tiempo_cierre_min) AS VARCHAR) AS min_value, CAST(max(tiempo_cierre_min) AS VARCHAR) AS max_value, count(DISTINCT tiempo_cierre_min) AS distinct_values FROM cleaned
  UNION ALL SELECT 18 AS position, 'real' AS column_name, 'tinyint' AS data_type, count(real) AS non_null, count(*) - count(real) AS nulls, CAST(min(real) AS VARCHAR) AS min_value, CAST(max(real) AS VARCHAR) AS max_value, count(DISTINCT real) AS distinct_values FROM cleaned
)
