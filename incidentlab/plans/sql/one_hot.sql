-- One-hot vocabulary: seen training categories in code-point order.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
fit AS (SELECT * FROM cleaned WHERE NOT coalesce(right(folio, 1) IN ('0', '5'), false)),
v AS (
  SELECT DISTINCT 'tipo_incidente_c4' AS column_name, tipo_incidente_c4 AS category FROM fit WHERE tipo_incidente_c4 IS NOT NULL
  UNION ALL SELECT DISTINCT 'incidente_c4' AS column_name, incidente_c4 AS category FROM fit WHERE incidente_c4 IS NOT NULL
  UNION ALL SELECT DISTINCT 'tipo_entrada' AS column_name, tipo_entrada AS category FROM fit WHERE tipo_entrada IS NOT NULL
  UNION ALL SELECT DISTINCT 'alcaldia_catalogo' AS column_name, alcaldia_catalogo AS category FROM fit WHERE alcaldia_catalogo IS NOT NULL
  UNION ALL SELECT DISTINCT 'dia_semana' AS column_name, dia_semana AS category FROM fit WHERE dia_semana IS NOT NULL
  UNION ALL SELECT DISTINCT 'franja' AS column_name, franja AS category FROM fit WHERE franja IS NOT NULL
)
SELECT column_name, category, CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS slot FROM v
