-- Share of real reports per alcaldia_catalogo value over the cleaned reports.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
g AS (SELECT alcaldia_catalogo, count(*) AS n, sum(real) AS real FROM cleaned GROUP BY alcaldia_catalogo),
t AS (SELECT sum(n) AS total, sum(real) AS total_real FROM g)
SELECT alcaldia_catalogo,
       CAST(row_number() OVER (ORDER BY CAST(real AS DOUBLE) / n, alcaldia_catalogo) AS INTEGER) AS rank,
       CAST(n AS BIGINT) AS n, CAST(real AS BIGINT) AS real,
       round_even(100.0 * real / n, 1) AS pct_real,
       round_even(100.0 * n / total, 2) AS pct_volume,
       round_even(100.0 * total_real / total, 1) AS global_pct_real
FROM g, t
WHERE alcaldia_catalogo IS NOT NULL
