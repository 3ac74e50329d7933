-- DBSCAN (eps 150 m, min_samples 200) by brute force: grid-join pairs, recursive reachability.
WITH RECURSIVE cleaned AS (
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
core AS (SELECT id FROM cnt WHERE n >= 200),
ce AS (SELECT nb.a, nb.b FROM nb JOIN core ca ON ca.id = nb.a JOIN core cb ON cb.id = nb.b),
reach(a, b) AS (SELECT id, id FROM core UNION SELECT r.a, ce.b FROM reach r JOIN ce ON ce.a = r.b),
comp AS (SELECT a AS id, min(b) AS comp FROM reach GROUP BY a),
ckey AS (SELECT comp, min(p.key) AS k FROM comp JOIN pts p ON p.id = comp.id GROUP BY comp),
num AS (SELECT comp, row_number() OVER (ORDER BY k) - 1 AS cluster FROM ckey),
core_lab AS (SELECT comp.id, num.cluster FROM comp JOIN num USING (comp)),
border AS (SELECT nb.a AS id, min(cl.cluster) AS cluster FROM nb JOIN core_lab cl ON cl.id = nb.b
           WHERE nb.a NOT IN (SELECT id FROM core) GROUP BY nb.a),
lab AS (SELECT p.x, p.y, coalesce(cl.cluster, b.cluster, -1) AS cluster
        FROM pts p LEFT JOIN core_lab cl ON cl.id = p.id LEFT JOIN border b ON b.id = p.id),
labelled AS (SELECT l.*, lab.cluster FROM located l JOIN lab ON lab.x = l.x AND lab.y = l.y)
SELECT CAST(count(DISTINCT CASE WHEN cluster >= 0 THEN cluster END) AS BIGINT) AS clusters,
       CAST(count(*) FILTER (WHERE cluster >= 0) AS BIGINT) AS clustered,
       CAST(count(*) FILTER (WHERE cluster < 0) AS BIGINT) AS noise,
       100.0 * count(*) FILTER (WHERE cluster >= 0) / count(*) AS clustered_pct,
       100.0 * count(*) FILTER (WHERE cluster < 0) / count(*) AS noise_pct
FROM labelled
