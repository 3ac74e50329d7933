-- The forest feature vector: one-hot categories (mode-filled), then raw numerics.
WITH cleaned AS (
  SELECT *, CAST(CASE WHEN codigo_cierre = 'A' THEN 1 ELSE 0 END AS TINYINT) AS real
  FROM incident_reports
  WHERE codigo_cierre IS DISTINCT FROM 'D' AND anio >= 2022
),
fit AS (SELECT * FROM cleaned WHERE NOT coalesce(right(folio, 1) IN ('0', '5'), false)),
voc_tipo_incidente_c4 AS (SELECT list(DISTINCT tipo_incidente_c4 ORDER BY tipo_incidente_c4) AS cats FROM fit WHERE tipo_incidente_c4 IS NOT NULL),
mode_tipo_incidente_c4 AS (SELECT v AS m FROM (SELECT tipo_incidente_c4 AS v, count(*) AS n FROM fit WHERE tipo_incidente_c4 IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)),
voc_incidente_c4 AS (SELECT list(DISTINCT incidente_c4 ORDER BY incidente_c4) AS cats FROM fit WHERE incidente_c4 IS NOT NULL),
mode_incidente_c4 AS (SELECT v AS m FROM (SELECT incidente_c4 AS v, count(*) AS n FROM fit WHERE incidente_c4 IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)),
voc_tipo_entrada AS (SELECT list(DISTINCT tipo_entrada ORDER BY tipo_entrada) AS cats FROM fit WHERE tipo_entrada IS NOT NULL),
mode_tipo_entrada AS (SELECT v AS m FROM (SELECT tipo_entrada AS v, count(*) AS n FROM fit WHERE tipo_entrada IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)),
voc_alcaldia_catalogo AS (SELECT list(DISTINCT alcaldia_catalogo ORDER BY alcaldia_catalogo) AS cats FROM fit WHERE alcaldia_catalogo IS NOT NULL),
mode_alcaldia_catalogo AS (SELECT v AS m FROM (SELECT alcaldia_catalogo AS v, count(*) AS n FROM fit WHERE alcaldia_catalogo IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)),
voc_dia_semana AS (SELECT list(DISTINCT dia_semana ORDER BY dia_semana) AS cats FROM fit WHERE dia_semana IS NOT NULL),
mode_dia_semana AS (SELECT v AS m FROM (SELECT dia_semana AS v, count(*) AS n FROM fit WHERE dia_semana IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)),
voc_franja AS (SELECT list(DISTINCT franja ORDER BY franja) AS cats FROM fit WHERE franja IS NOT NULL),
mode_franja AS (SELECT v AS m FROM (SELECT franja AS v, count(*) AS n FROM fit WHERE franja IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1))
SELECT r.folio, r.real, list_concat(list_concat(list_concat(list_concat(list_concat(list_concat(list_transform(v0.cats, lambda x: CASE WHEN x = coalesce(r.tipo_incidente_c4, m0.m) THEN 1.0 ELSE 0.0 END), list_transform(v1.cats, lambda x: CASE WHEN x = coalesce(r.incidente_c4, m1.m) THEN 1.0 ELSE 0.0 END)), list_transform(v2.cats, lambda x: CASE WHEN x = coalesce(r.tipo_entrada, m2.m) THEN 1.0 ELSE 0.0 END)), list_transform(v3.cats, lambda x: CASE WHEN x = coalesce(r.alcaldia_catalogo, m3.m) THEN 1.0 ELSE 0.0 END)), list_transform(v4.cats, lambda x: CASE WHEN x = coalesce(r.dia_semana, m4.m) THEN 1.0 ELSE 0.0 END)), list_transform(v5.cats, lambda x: CASE WHEN x = coalesce(r.franja, m5.m) THEN 1.0 ELSE 0.0 END)), [CAST(r.hora AS DOUBLE), CAST(r.mes AS DOUBLE), CAST(r.anio AS DOUBLE), CAST(r.latitud AS DOUBLE), CAST(r.longitud AS DOUBLE)]) AS features
FROM cleaned r, voc_tipo_incidente_c4 v0, mode_tipo_incidente_c4 m0, voc_incidente_c4 v1, mode_incidente_c4 m1, voc_tipo_entrada v2, mode_tipo_entrada m2, voc_alcaldia_catalogo v3, mode_alcaldia_catalogo m3, voc_dia_semana v4, mode_dia_semana m4, voc_franja v5, mode_franja m5
