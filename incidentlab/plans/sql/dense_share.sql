-- Share of reports with at least 200 reports within 150 m.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
located AS (
  SELECT folio, latitud, longitud, real, incidente_c4, alcaldia_catalogo, franja,
         (longitud - (-99.13)) * 111320.0 * 0.9434543202870724 AS x, (latitud - 19.36) * 110540.0 AS y
  FROM cleaned WHERE latitud IS NOT NULL AND longitud IS NOT NULL
),
pts AS (SELECT x, y, count(*) AS w, min(folio) AS key, row_number() OVER () AS id FROM located GROUP BY x, y),
g AS (SELECT *, CAST(floor(x / 150) AS BIGINT) AS gx, CAST(floor(y / 150) AS BIGINT) AS gy FROM pts),
nb AS (SELECT a.id AS a, b.id AS b, b.w AS w
       FROM g a JOIN g b ON b.gx BETWEEN a.gx - 1 AND a.gx + 1 AND b.gy BETWEEN a.gy - 1 AND a.gy + 1
       WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 150 * 150),
cnt AS (SELECT a AS id, sum(w) AS n FROM nb GROUP BY a),
pc AS (SELECT p.w, c.n FROM pts p JOIN cnt c ON c.id = p.id)
SELECT 150.0 AS eps, 200 AS k, CAST(sum(w) AS BIGINT) AS n, CAST(sum(CASE WHEN n >= 200 THEN w ELSE 0 END) AS BIGINT) AS dense,
       CAST(sum(CASE WHEN n >= 200 THEN w ELSE 0 END) AS DOUBLE) / sum(w) AS share
FROM pc
