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
c AS (SELECT count(*) FILTER (WHERE real = 0 AND prediction = 0) AS tn,
                  count(*) FILTER (WHERE real = 0 AND prediction = 1) AS fp,
                  count(*) FILTER (WHERE real = 1 AND prediction = 0) AS fn,
                  count(*) FILTER (WHERE real = 1 AND prediction = 1) AS tp FROM scored),
pc AS (SELECT *, tn + fp + fn + tp AS total,
              CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0 END AS p1,
              CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0 END AS r1,
              CASE WHEN tn + fn > 0 THEN CAST(tn AS DOUBLE) / (tn + fn) ELSE 0 END AS p0,
              CASE WHEN tn + fp > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) ELSE 0 END AS r0,
              tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM pc)
SELECT CASE WHEN total > 0 THEN CAST(tp + tn AS DOUBLE) / total ELSE 0 END AS accuracy,
       (p0 + p1) / 2 AS macro_precision, (r0 + r1) / 2 AS macro_recall, (f1_0 + f1_1) / 2 AS macro_f1,
       (s0 * p0 + s1 * p1) / total AS weighted_precision, (s0 * r0 + s1 * r1) / total AS weighted_recall,
       (s0 * f1_0 + s1 * f1_1) / total AS weighted_f1 FROM f
