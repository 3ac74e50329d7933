-- Top-12 frequencies per categorical column of the raw table, nulls included.
WITH c AS (
  SELECT 'codigo_cierre' AS column_name, codigo_cierre AS value, count(*) AS n FROM incident_reports GROUP BY 2
  UNION ALL SELECT 'tipo_incidente_c4' AS column_name, tipo_incidente_c4 AS value, count(*) AS n FROM incident_reports GROUP BY 2
  UNION ALL SELECT 'incidente_c4' AS column_name, incidente_c4 AS value, count(*) AS n FROM incident_reports GROUP BY 2
  UNION ALL SELECT 'tipo_entrada' AS column_name, tipo_entrada AS value, count(*) AS n FROM incident_reports GROUP BY 2
  UNION ALL SELECT 'alcaldia_catalogo' AS column_name, alcaldia_catalogo AS value, count(*) AS n FROM incident_reports GROUP BY 2
  UNION ALL SELECT 'dia_semana' AS column_name, dia_semana AS value, count(*) AS n FROM incident_reports GROUP BY 2
  UNION ALL SELECT 'franja' AS column_name, franja AS value, count(*) AS n FROM incident_reports GROUP BY 2
), t AS (SELECT count(*) AS total FROM incident_reports),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS count,
       round_even(100.0 * n / total, 2) AS pct
FROM r, t WHERE rank <= 12
