-- Working table from the feed: latest delivery per folio, validated, typed.
WITH f AS (SELECT DISTINCT * FROM intake_feed),
cur AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY folio ORDER BY entregado_en DESC) = 1),
p AS (
  SELECT *,
         coalesce(try_strptime(fecha_creacion, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(fecha_creacion, '%d/%m/%Y %H:%M')) AS created,
         coalesce(try_strptime(fecha_cierre, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(fecha_cierre, '%d/%m/%Y %H:%M')) AS closed,
         upper(trim(codigo_cierre)) AS code
  FROM cur
),
v AS (
  SELECT * FROM p
  WHERE codigo_cierre IS NOT NULL AND created IS NOT NULL AND code IN ('A', 'D', 'F', 'I')
    AND latitud BETWEEN 19.0 AND 19.7 AND longitud BETWEEN -99.4 AND -98.9
)
SELECT folio, CAST(created AS TIMESTAMP) AS fecha_creacion, CAST(closed AS TIMESTAMP) AS fecha_cierre,
       code AS codigo_cierre,
       CASE code WHEN 'A' THEN 'Afirmativo' WHEN 'D' THEN 'Duplicado' WHEN 'F' THEN 'Falso' ELSE 'Informativo' END
         AS cierre_desc,
       CAST(CASE WHEN code = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real,
       CAST(hour(created) AS INTEGER) AS hora, CAST(month(created) AS INTEGER) AS mes,
       CAST(year(created) AS INTEGER) AS anio,
       CASE isodow(created) WHEN 1 THEN 'Lunes' WHEN 2 THEN 'Martes' WHEN 3 THEN 'Miércoles' WHEN 4 THEN 'Jueves'
                            WHEN 5 THEN 'Viernes' WHEN 6 THEN 'Sábado' ELSE 'Domingo' END AS dia_semana,
       CASE WHEN hour(created) < 6 THEN 'Madrugada' WHEN hour(created) < 12 THEN 'Mañana'
            WHEN hour(created) < 18 THEN 'Tarde' ELSE 'Noche' END AS franja,
       CASE WHEN date_diff('second', created, closed) > 0 THEN date_diff('second', created, closed) / 60.0 END
         AS tiempo_cierre_min,
       latitud, longitud, tipo_incidente_c4, incidente_c4, tipo_entrada, alcaldia_catalogo, clas_con_f_alarma
FROM v
