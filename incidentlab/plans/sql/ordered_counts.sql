-- Counts of day bands and weekdays in their natural order.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
o(column_name, position, value) AS (VALUES
  ('franja', 1, 'Madrugada'), ('franja', 2, 'Mañana'), ('franja', 3, 'Tarde'), ('franja', 4, 'Noche'),
  ('dia_semana', 1, 'Lunes'), ('dia_semana', 2, 'Martes'), ('dia_semana', 3, 'Miércoles'),
  ('dia_semana', 4, 'Jueves'), ('dia_semana', 5, 'Viernes'), ('dia_semana', 6, 'Sábado'),
  ('dia_semana', 7, 'Domingo')),
c AS (SELECT 'franja' AS column_name, franja AS value, count(*) AS n FROM cleaned GROUP BY 2
      UNION ALL SELECT 'dia_semana', dia_semana, count(*) FROM cleaned GROUP BY 2)
SELECT o.column_name, CAST(o.position AS INTEGER) AS position, o.value, CAST(c.n AS BIGINT) AS count
FROM o LEFT JOIN c ON c.column_name = o.column_name AND c.value = o.value
