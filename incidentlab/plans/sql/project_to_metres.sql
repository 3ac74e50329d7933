-- Local metres of each located cleaned report.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
located AS (
  SELECT folio, latitud, longitud, real, incidente_c4, alcaldia_catalogo, franja,
         (longitud - (-99.13)) * 111320.0 * 0.9434543202870724 AS x, (latitud - 19.36) * 110540.0 AS y
  FROM cleaned WHERE latitud IS NOT NULL AND longitud IS NOT NULL
)
SELECT folio, x, y FROM located
