-- 24 equal-width bins of the hour over [min, max]; the last bin holds the maximum.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
v AS (SELECT CAST(hora AS DOUBLE) AS v FROM cleaned WHERE hora IS NOT NULL),
s AS (SELECT min(v) AS mn, max(v) AS mx, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
             (max(v) - min(v)) / 24 AS w FROM v),
b AS (SELECT CASE WHEN s.w > 0 THEN least(CAST(floor((v.v - s.mn) / s.w) AS BIGINT) + 1, 24) ELSE 1 END AS bin,
             count(*) AS c
      FROM v, s GROUP BY 1)
SELECT CAST(k.bin AS INTEGER) AS bin, s.mn + (k.bin - 1) * s.w AS lower, s.mn + k.bin * s.w AS upper,
       CAST(coalesce(b.c, 0) AS BIGINT) AS count, s.mean, s.median
FROM s, (SELECT range AS bin FROM range(1, 25)) k LEFT JOIN b ON b.bin = k.bin
