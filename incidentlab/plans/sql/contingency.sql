-- Zero-filled borough x channel counts after dropping rows with either null.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
k AS (SELECT * FROM cleaned WHERE alcaldia_catalogo IS NOT NULL AND tipo_entrada IS NOT NULL),
r AS (SELECT DISTINCT alcaldia_catalogo FROM k),
c AS (SELECT DISTINCT tipo_entrada FROM k),
n AS (SELECT alcaldia_catalogo, tipo_entrada, count(*) AS n FROM k GROUP BY ALL)
SELECT r.alcaldia_catalogo, c.tipo_entrada, CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM r CROSS JOIN c LEFT JOIN n USING (alcaldia_catalogo, tipo_entrada)
