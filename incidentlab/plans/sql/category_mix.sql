-- Per borough, the share of each of the five main channels other than the dominant one.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
k AS (SELECT * FROM cleaned WHERE alcaldia_catalogo IS NOT NULL AND tipo_entrada IS NOT NULL),
r AS (SELECT alcaldia_catalogo, count(*) AS rn FROM k GROUP BY 1),
c AS (SELECT DISTINCT tipo_entrada FROM k),
n AS (SELECT alcaldia_catalogo, tipo_entrada, count(*) AS n FROM k GROUP BY ALL),
cells AS (SELECT r.alcaldia_catalogo, c.tipo_entrada, 100.0 * coalesce(n.n, 0) / r.rn AS pct,
                 coalesce(n.n, 0) AS n
          FROM r CROSS JOIN c LEFT JOIN n USING (alcaldia_catalogo, tipo_entrada)),
cs AS (SELECT tipo_entrada, sum(n) AS tot, sum(pct) AS sp FROM cells GROUP BY 1),
dom AS (SELECT *, row_number() OVER (ORDER BY tot DESC, tipo_entrada) AS d FROM cs),
kept AS (SELECT tipo_entrada FROM (SELECT *, row_number() OVER (ORDER BY sp DESC, tipo_entrada) AS kk
                                   FROM dom WHERE d > 1) WHERE kk <= 5),
br AS (SELECT alcaldia_catalogo, row_number() OVER (ORDER BY rn DESC, alcaldia_catalogo) AS borough_rank FROM r)
SELECT cells.alcaldia_catalogo, cells.tipo_entrada, CAST(br.borough_rank AS INTEGER) AS borough_rank, cells.pct
FROM cells JOIN kept USING (tipo_entrada) JOIN br USING (alcaldia_catalogo)
