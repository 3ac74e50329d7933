-- Day-band profile of each channel with at least 100 reports.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
k AS (SELECT * FROM cleaned WHERE tipo_entrada IS NOT NULL AND franja IS NOT NULL),
t AS (SELECT tipo_entrada, count(*) AS n FROM k GROUP BY 1 HAVING count(*) >= 100),
o(position, franja) AS (VALUES (1, 'Madrugada'), (2, 'Mañana'), (3, 'Tarde'), (4, 'Noche')),
c AS (SELECT tipo_entrada, franja, count(*) AS c FROM k GROUP BY ALL)
SELECT t.tipo_entrada, CAST(o.position AS INTEGER) AS position, o.franja,
       100.0 * coalesce(c.c, 0) / t.n AS pct
FROM t CROSS JOIN o LEFT JOIN c ON c.tipo_entrada = t.tipo_entrada AND c.franja = o.franja
