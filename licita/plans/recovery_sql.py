"""DuckDB statement of the request status of an unstable download."""

REQUEST_STATUS_SQL = """WITH r AS (
  SELECT *, coalesce(estado_http = 200, false) AS ok,
    CASE WHEN json_valid(cuerpo) AND json_type(cuerpo) = 'ARRAY' THEN CAST(cuerpo AS JSON) END AS j
  FROM respuestas_descarga
),
l AS (
  SELECT *, coalesce(ok AND len(list_filter(CAST(j AS JSON[]), lambda x: json_type(x) <> 'OBJECT')) = 0, false) AS legible
  FROM r
),
b AS (
  SELECT peticion_id, respuesta_id, json_array_length(j) AS n,
    row_number() OVER (PARTITION BY peticion_id ORDER BY intento DESC, respuesta_id) AS orden
  FROM l WHERE legible
)
SELECT p.peticion_id,
  CASE WHEN b.respuesta_id IS NOT NULL THEN 'leida' WHEN p.danadas > 0 THEN 'danada' ELSE 'fallida' END AS estado,
  b.respuesta_id, coalesce(b.n, 0) AS registros, p.danadas
FROM (SELECT peticion_id, count(*) FILTER (ok AND NOT legible) AS danadas FROM l GROUP BY 1) p
LEFT JOIN b ON b.peticion_id = p.peticion_id AND b.orden = 1"""
