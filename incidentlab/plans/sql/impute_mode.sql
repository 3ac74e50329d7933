-- Training mode of each categorical feature, ties to the smallest.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
fit AS (SELECT * FROM cleaned WHERE NOT coalesce(right(folio, 1) IN ('0', '5'), false))
SELECT 'tipo_incidente_c4' AS column_name, (SELECT v FROM (SELECT tipo_incidente_c4 AS v, count(*) AS n FROM fit WHERE tipo_incidente_c4 IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS fill_value
UNION ALL
SELECT 'incidente_c4' AS column_name, (SELECT v FROM (SELECT incidente_c4 AS v, count(*) AS n FROM fit WHERE incidente_c4 IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS fill_value
UNION ALL
SELECT 'tipo_entrada' AS column_name, (SELECT v FROM (SELECT tipo_entrada AS v, count(*) AS n FROM fit WHERE tipo_entrada IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS fill_value
UNION ALL
SELECT 'alcaldia_catalogo' AS column_name, (SELECT v FROM (SELECT alcaldia_catalogo AS v, count(*) AS n FROM fit WHERE alcaldia_catalogo IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS fill_value
UNION ALL
SELECT 'dia_semana' AS column_name, (SELECT v FROM (SELECT dia_semana AS v, count(*) AS n FROM fit WHERE dia_semana IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS fill_value
UNION ALL
SELECT 'franja' AS column_name, (SELECT v FROM (SELECT franja AS v, count(*) AS n FROM fit WHERE franja IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS fill_value
