-- Stand-in scorer: training rate of real per (subtype, channel), measured on the holdout.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
s AS (SELECT *, coalesce(right(folio, 1) IN ('0', '5'), false) AS is_test FROM cleaned),
tr AS (SELECT * FROM s WHERE NOT is_test),
te AS (SELECT * FROM s WHERE is_test),
m AS (SELECT avg(CAST(real AS DOUBLE)) AS m FROM tr),
r AS (SELECT incidente_c4, tipo_entrada, avg(CAST(real AS DOUBLE)) AS rate FROM tr GROUP BY ALL),
scored AS (
  SELECT te.*, coalesce(r.rate, m.m) AS score,
         CASE WHEN coalesce(r.rate, m.m) > m.m THEN 1 ELSE 0 END AS prediction
  FROM te LEFT JOIN r ON te.incidente_c4 IS NOT DISTINCT FROM r.incidente_c4
                     AND te.tipo_entrada IS NOT DISTINCT FROM r.tipo_entrada
  CROSS JOIN m
),
g AS (SELECT tipo_entrada, count(*) AS n, 100.0 * count(*) FILTER (WHERE real <> prediction) / count(*) AS e
      FROM scored WHERE tipo_entrada IS NOT NULL GROUP BY 1 HAVING count(*) >= 100)
SELECT tipo_entrada, CAST(n AS BIGINT) AS n, round_even(e, 1) AS error_pct,
       CAST(row_number() OVER (ORDER BY e DESC, tipo_entrada) AS INTEGER) AS rank
FROM g
