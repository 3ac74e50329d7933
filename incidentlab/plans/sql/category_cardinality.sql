-- Exact distinct non-null values of each categorical column.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
)
SELECT 'codigo_cierre' AS column_name, CAST(count(DISTINCT codigo_cierre) AS BIGINT) AS distinct_values FROM cleaned
UNION ALL
SELECT 'tipo_incidente_c4' AS column_name, CAST(count(DISTINCT tipo_incidente_c4) AS BIGINT) AS distinct_values FROM cleaned
UNION ALL
SELECT 'incidente_c4' AS column_name, CAST(count(DISTINCT incidente_c4) AS BIGINT) AS distinct_values FROM cleaned
UNION ALL
SELECT 'tipo_entrada' AS column_name, CAST(count(DISTINCT tipo_entrada) AS BIGINT) AS distinct_values FROM cleaned
UNION ALL
SELECT 'alcaldia_catalogo' AS column_name, CAST(count(DISTINCT alcaldia_catalogo) AS BIGINT) AS distinct_values FROM cleaned
UNION ALL
SELECT 'dia_semana' AS column_name, CAST(count(DISTINCT dia_semana) AS BIGINT) AS distinct_values FROM cleaned
UNION ALL
SELECT 'franja' AS column_name, CAST(count(DISTINCT franja) AS BIGINT) AS distinct_values FROM cleaned
