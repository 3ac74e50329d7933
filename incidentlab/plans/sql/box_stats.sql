-- Box-plot numbers of minutes to close.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
v AS (SELECT tiempo_cierre_min AS v FROM cleaned WHERE tiempo_cierre_min IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v),
l AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT q1, median, q3,
       (SELECT min(v) FROM v WHERE v >= lo) AS lower_whisker,
       (SELECT max(v) FROM v WHERE v <= hi) AS upper_whisker,
       CAST((SELECT count(*) FROM v WHERE v < lo) AS BIGINT) AS fliers_low,
       CAST((SELECT count(*) FROM v WHERE v > hi) AS BIGINT) AS fliers_high
FROM l
