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
sc AS (SELECT score, count(*) FILTER (WHERE real = 1) AS pos, count(*) FILTER (WHERE real = 0) AS neg
       FROM scored GROUP BY score),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM sc),
cum AS (SELECT score, row_number() OVER (ORDER BY score DESC) AS position,
               sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
               sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp FROM sc)
SELECT 0 AS position, CAST(NULL AS DOUBLE) AS threshold, CASE WHEN n > 0 THEN 0.0 END AS fpr,
       CASE WHEN p > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT CAST(position AS INTEGER), score, CASE WHEN n > 0 THEN CAST(fp AS DOUBLE) / n END,
       CASE WHEN p > 0 THEN CAST(tp AS DOUBLE) / p END FROM cum, t
