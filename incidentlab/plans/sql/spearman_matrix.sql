-- Spearman rank correlation for every ordered pair of numeric columns and the target.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
pairs AS (
  SELECT 'hora' AS col_a, 'hora' AS col_b,
         (SELECT CASE WHEN count(*) >= 2 AND var_pop(hora) > 0 THEN 1.0 END FROM cleaned WHERE hora IS NOT NULL) AS rho
  UNION ALL SELECT 'hora' AS col_a, 'mes' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY hora) + (count(*) OVER (PARTITION BY hora) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY mes) + (count(*) OVER (PARTITION BY mes) - 1) / 2.0 AS rb
          FROM cleaned WHERE hora IS NOT NULL AND mes IS NOT NULL)) AS rho
  UNION ALL SELECT 'hora' AS col_a, 'anio' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY hora) + (count(*) OVER (PARTITION BY hora) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY anio) + (count(*) OVER (PARTITION BY anio) - 1) / 2.0 AS rb
          FROM cleaned WHERE hora IS NOT NULL AND anio IS NOT NULL)) AS rho
  UNION ALL SELECT 'hora' AS col_a, 'latitud' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY hora) + (count(*) OVER (PARTITION BY hora) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY latitud) + (count(*) OVER (PARTITION BY latitud) - 1) / 2.0 AS rb
          FROM cleaned WHERE hora IS NOT NULL AND latitud IS NOT NULL)) AS rho
  UNION ALL SELECT 'hora' AS col_a, 'longitud' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY hora) + (count(*) OVER (PARTITION BY hora) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY longitud) + (count(*) OVER (PARTITION BY longitud) - 1) / 2.0 AS rb
          FROM cleaned WHERE hora IS NOT NULL AND longitud IS NOT NULL)) AS rho
  UNION ALL SELECT 'hora' AS col_a, 'tiempo_cierre_min' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY hora) + (count(*) OVER (PARTITION BY hora) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY tiempo_cierre_min) + (count(*) OVER (PARTITION BY tiempo_cierre_min) - 1) / 2.0 AS rb
          FROM cleaned WHERE hora IS NOT NULL AND tiempo_cierre_min IS NOT NULL)) AS rho
  UNION ALL SELECT 'hora' AS col_a, 'real' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY hora) + (count(*) OVER (PARTITION BY hora) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY real) + (count(*) OVER (PARTITION BY real) - 1) / 2.0 AS rb
          FROM cleaned WHERE hora IS NOT NULL AND real IS NOT NULL)) AS rho
  UNION ALL SELECT 'mes' AS col_a, 'mes' AS col_b,
         (SELECT CASE WHEN count(*) >= 2 AND var_pop(mes) > 0 THEN 1.0 END FROM cleaned WHERE mes IS NOT NULL) AS rho
  UNION ALL SELECT 'mes' AS col_a, 'anio' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY mes) + (count(*) OVER (PARTITION BY mes) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY anio) + (count(*) OVER (PARTITION BY anio) - 1) / 2.0 AS rb
          FROM cleaned WHERE mes IS NOT NULL AND anio IS NOT NULL)) AS rho
  UNION ALL SELECT 'mes' AS col_a, 'latitud' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY mes) + (count(*) OVER (PARTITION BY mes) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY latitud) + (count(*) OVER (PARTITION BY latitud) - 1) / 2.0 AS rb
          FROM cleaned WHERE mes IS NOT NULL AND latitud IS NOT NULL)) AS rho
  UNION ALL SELECT 'mes' AS col_a, 'longitud' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY mes) + (count(*) OVER (PARTITION BY mes) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY longitud) + (count(*) OVER (PARTITION BY longitud) - 1) / 2.0 AS rb
          FROM cleaned WHERE mes IS NOT NULL AND longitud IS NOT NULL)) AS rho
  UNION ALL SELECT 'mes' AS col_a, 'tiempo_cierre_min' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY mes) + (count(*) OVER (PARTITION BY mes) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY tiempo_cierre_min) + (count(*) OVER (PARTITION BY tiempo_cierre_min) - 1) / 2.0 AS rb
          FROM cleaned WHERE mes IS NOT NULL AND tiempo_cierre_min IS NOT NULL)) AS rho
  UNION ALL SELECT 'mes' AS col_a, 'real' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY mes) + (count(*) OVER (PARTITION BY mes) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY real) + (count(*) OVER (PARTITION BY real) - 1) / 2.0 AS rb
          FROM cleaned WHERE mes IS NOT NULL AND real IS NOT NULL)) AS rho
  UNION ALL SELECT 'anio' AS col_a, 'anio' AS col_b,
         (SELECT CASE WHEN count(*) >= 2 AND var_pop(anio) > 0 THEN 1.0 END FROM cleaned WHERE anio IS NOT NULL) AS rho
  UNION ALL SELECT 'anio' AS col_a, 'latitud' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY anio) + (count(*) OVER (PARTITION BY anio) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY latitud) + (count(*) OVER (PARTITION BY latitud) - 1) / 2.0 AS rb
          FROM cleaned WHERE anio IS NOT NULL AND latitud IS NOT NULL)) AS rho
  UNION ALL SELECT 'anio' AS col_a, 'longitud' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY anio) + (count(*) OVER (PARTITION BY anio) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY longitud) + (count(*) OVER (PARTITION BY longitud) - 1) / 2.0 AS rb
          FROM cleaned WHERE anio IS NOT NULL AND longitud IS NOT NULL)) AS rho
  UNION ALL SELECT 'anio' AS col_a, 'tiempo_cierre_min' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY anio) + (count(*) OVER (PARTITION BY anio) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY tiempo_cierre_min) + (count(*) OVER (PARTITION BY tiempo_cierre_min) - 1) / 2.0 AS rb
          FROM cleaned WHERE anio IS NOT NULL AND tiempo_cierre_min IS NOT NULL)) AS rho
  UNION ALL SELECT 'anio' AS col_a, 'real' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY anio) + (count(*) OVER (PARTITION BY anio) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY real) + (count(*) OVER (PARTITION BY real) - 1) / 2.0 AS rb
          FROM cleaned WHERE anio IS NOT NULL AND real IS NOT NULL)) AS rho
  UNION ALL SELECT 'latitud' AS col_a, 'latitud' AS col_b,
         (SELECT CASE WHEN count(*) >= 2 AND var_pop(latitud) > 0 THEN 1.0 END FROM cleaned WHERE latitud IS NOT NULL) AS rho
  UNION ALL SELECT 'latitud' AS col_a, 'longitud' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY latitud) + (count(*) OVER (PARTITION BY latitud) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY longitud) + (count(*) OVER (PARTITION BY longitud) - 1) / 2.0 AS rb
          FROM cleaned WHERE latitud IS NOT NULL AND longitud IS NOT NULL)) AS rho
  UNION ALL SELECT 'latitud' AS col_a, 'tiempo_cierre_min' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY latitud) + (count(*) OVER (PARTITION BY latitud) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY tiempo_cierre_min) + (count(*) OVER (PARTITION BY tiempo_cierre_min) - 1) / 2.0 AS rb
          FROM cleaned WHERE latitud IS NOT NULL AND tiempo_cierre_min IS NOT NULL)) AS rho
  UNION ALL SELECT 'latitud' AS col_a, 'real' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY latitud) + (count(*) OVER (PARTITION BY latitud) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY real) + (count(*) OVER (PARTITION BY real) - 1) / 2.0 AS rb
          FROM cleaned WHERE latitud IS NOT NULL AND real IS NOT NULL)) AS rho
  UNION ALL SELECT 'longitud' AS col_a, 'longitud' AS col_b,
         (SELECT CASE WHEN count(*) >= 2 AND var_pop(longitud) > 0 THEN 1.0 END FROM cleaned WHERE longitud IS NOT NULL) AS rho
  UNION ALL SELECT 'longitud' AS col_a, 'tiempo_cierre_min' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY longitud) + (count(*) OVER (PARTITION BY longitud) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY tiempo_cierre_min) + (count(*) OVER (PARTITION BY tiempo_cierre_min) - 1) / 2.0 AS rb
          FROM cleaned WHERE longitud IS NOT NULL AND tiempo_cierre_min IS NOT NULL)) AS rho
  UNION ALL SELECT 'longitud' AS col_a, 'real' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY longitud) + (count(*) OVER (PARTITION BY longitud) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY real) + (count(*) OVER (PARTITION BY real) - 1) / 2.0 AS rb
          FROM cleaned WHERE longitud IS NOT NULL AND real IS NOT NULL)) AS rho
  UNION ALL SELECT 'tiempo_cierre_min' AS col_a, 'tiempo_cierre_min' AS col_b,
         (SELECT CASE WHEN count(*) >= 2 AND var_pop(tiempo_cierre_min) > 0 THEN 1.0 END FROM cleaned WHERE tiempo_cierre_min IS NOT NULL) AS rho
  UNION ALL SELECT 'tiempo_cierre_min' AS col_a, 'real' AS col_b, (
    SELECT CASE WHEN count(*) >= 2 AND stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
                THEN covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END
    FROM (SELECT rank() OVER (ORDER BY tiempo_cierre_min) + (count(*) OVER (PARTITION BY tiempo_cierre_min) - 1) / 2.0 AS ra,
                 rank() OVER (ORDER BY real) + (count(*) OVER (PARTITION BY real) - 1) / 2.0 AS rb
          FROM cleaned WHERE tiempo_cierre_min IS NOT NULL AND real IS NOT NULL)) AS rho
  UNION ALL SELECT 'real' AS col_a, 'real' AS col_b,
         (SELECT CASE WHEN count(*) >= 2 AND var_pop(real) > 0 THEN 1.0 END FROM cleaned WHERE real IS NOT NULL) AS rho
)
SELECT col_a, col_b, CAST(rho AS DOUBLE) AS rho FROM pairs
UNION ALL SELECT col_b, col_a, CAST(rho AS DOUBLE) FROM pairs WHERE col_a <> col_b
