WITH placed AS (
  SELECT row_number() OVER () AS i, *,
         (longitud + 99.13) * 111320 * cos(radians(19.36)) AS x, (latitud - 19.36) * 110540 AS y
  FROM incident_reports
),
open_incidents AS (
  SELECT folio, fecha_creacion, x, y,
         fecha_creacion + to_microseconds(CAST(round(tiempo_cierre_min * 60000000) AS BIGINT)) AS closed
  FROM placed
  WHERE codigo_cierre = 'A' AND tiempo_cierre_min IS NOT NULL AND NOT isnan(tiempo_cierre_min)
),
near AS (
  SELECT d.i, a.folio, a.fecha_creacion, sqrt((a.x - d.x) * (a.x - d.x) + (a.y - d.y) * (a.y - d.y)) AS distance_m
  FROM placed d JOIN open_incidents a
    ON a.fecha_creacion <= d.fecha_creacion AND a.closed >= d.fecha_creacion AND a.folio <> d.folio
  WHERE d.codigo_cierre = 'D' AND abs(a.x - d.x) <= 150 AND abs(a.y - d.y) <= 150
),
originals AS (
  SELECT * FROM near WHERE distance_m <= 150
  QUALIFY row_number() OVER (PARTITION BY i ORDER BY distance_m, fecha_creacion DESC, folio) = 1
)
SELECT d.folio, d.fecha_creacion, o.folio AS original_folio, o.distance_m,
       date_diff('microsecond', o.fecha_creacion, d.fecha_creacion) / 60000000.0 AS minutes_after
FROM placed d LEFT JOIN originals o USING (i)
WHERE d.codigo_cierre = 'D'
