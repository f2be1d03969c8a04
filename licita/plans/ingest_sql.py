"""DuckDB statements of the ingestion jobs (see ``licita.plans.oracle``)."""

from licita.plans.oracle import time_sql
from licita.schema import SOURCE_FIELDS

# Per request the 200 response with the highest attempt; its body's elements as records.
RECORDS_CTE = """
b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY periodo, desplazamiento
                                 ORDER BY intento DESC, pagina_id) AS rn
    FROM paginas_api WHERE estado_http = 200)
  WHERE rn = 1
),
bj AS (SELECT * FROM b WHERE json_valid(cuerpo)),
e AS (
  SELECT periodo, desplazamiento, pagina_id, cuerpo,
    unnest(range(json_array_length(cuerpo)::BIGINT)) AS pos
  FROM bj
),
rec AS (
  SELECT periodo, desplazamiento, pagina_id, CAST(pos AS INTEGER) AS posicion,
    json_extract(cuerpo, '$[' || pos || ']') AS j
  FROM e
)"""

FIELDS = ", ".join(f"j->>'{c}' AS {c}" for c in SOURCE_FIELDS) + ", (j->'geo')::VARCHAR AS geo"

PAGE_RECORDS_SQL = f"WITH {RECORDS_CTE}\nSELECT periodo, desplazamiento, posicion, {FIELDS} FROM rec"

INGEST_REPORT_SQL = f"""WITH {RECORDS_CTE},
req AS (SELECT periodo, desplazamiento, max((estado_http = 200)::INTEGER) AS ok
        FROM paginas_api GROUP BY 1, 2),
n AS (SELECT periodo, desplazamiento,
        CASE WHEN json_valid(cuerpo) THEN json_array_length(cuerpo) ELSE 0 END AS n FROM b),
per AS (SELECT req.periodo, count(*) FILTER (ok = 0) AS fall, count(*) FILTER (ok = 1) AS paginas,
          coalesce(sum(n.n), 0)::BIGINT AS registros
        FROM req LEFT JOIN n USING (periodo, desplazamiento) GROUP BY 1),
errs AS (SELECT periodo, estado_http, row_number() OVER (
           PARTITION BY periodo ORDER BY recibido_en DESC, pagina_id DESC) AS rn,
           count(*) OVER (PARTITION BY periodo) AS reintentos
         FROM paginas_api WHERE estado_http <> 200)
SELECT per.periodo,
  CASE WHEN fall > 0 THEN 'fallido' WHEN registros = 0 THEN 'vacio' ELSE 'guardado' END AS estado,
  registros, paginas, coalesce(errs.reintentos, 0) AS reintentos,
  CAST(errs.estado_http AS INTEGER) AS ultimo_error
FROM per LEFT JOIN (SELECT * FROM errs WHERE rn = 1) errs USING (periodo)"""

COLUMN_CATALOG_SQL = """WITH s AS (
  SELECT captura_id, cuerpo, json_array_length(cuerpo->'columns') AS n FROM metadatos_api
), e AS (SELECT captura_id, cuerpo, n, unnest(range(n::BIGINT)) AS i FROM s)
SELECT captura_id, CAST(i + 1 AS INTEGER) AS posicion,
  json_extract(cuerpo, '$.columns[' || i || ']')->>'name' AS nombre,
  json_extract(cuerpo, '$.columns[' || i || ']')->>'fieldName' AS campo,
  json_extract(cuerpo, '$.columns[' || i || ']')->>'dataTypeName' AS tipo,
  CAST(n AS INTEGER) AS n_columnas
FROM e"""

_CANONICAL = (
    "list_transform(list_sort(json_keys(j)), lambda k: [k, json_extract(j, '$.\"' || k || '\"')::VARCHAR])"
)

PAGE_EDGE_REPEATS_SQL = f"""WITH {RECORDS_CTE}
SELECT periodo, j->>'id_del_proceso' AS id_del_proceso, j->>'id_adjudicacion' AS id_adjudicacion,
  count(*) AS veces, list_sort(list(DISTINCT desplazamiento)) AS desplazamientos
FROM rec GROUP BY periodo, {_CANONICAL}, 2, 3 HAVING count(*) > 1"""

LATEST_CATALOG_CTE = """
snap AS (SELECT * FROM metadatos_api ORDER BY consultado_en DESC, captura_id DESC LIMIT 1),
cat AS (
  SELECT json_extract(cuerpo, '$.columns[' || i || ']')->>'fieldName' AS campo, n
  FROM (SELECT cuerpo, json_array_length(cuerpo->'columns') AS n,
          unnest(range(json_array_length(cuerpo->'columns')::BIGINT)) AS i FROM snap)
)"""

SCHEMA_DRIFT_REPORT_SQL = f"""WITH {LATEST_CATALOG_CTE},
d AS (SELECT list_sort(list(DISTINCT campo)) AS declarados FROM cat WHERE campo IS NOT NULL),
ok AS (SELECT pagina_id, periodo, cuerpo FROM paginas_api WHERE estado_http = 200 AND json_valid(cuerpo)),
e AS (SELECT pagina_id, periodo, cuerpo, unnest(range(json_array_length(cuerpo)::BIGINT)) AS pos FROM ok),
k AS (SELECT pagina_id, periodo, unnest(json_keys(json_extract(cuerpo, '$[' || pos || ']'))) AS clave FROM e),
pk AS (SELECT pagina_id, periodo, list_sort(list(DISTINCT clave)) AS usadas FROM k GROUP BY 1, 2)
SELECT pagina_id, periodo,
  list_sort(list_filter(usadas, lambda x: NOT list_contains(declarados, x))) AS claves_extra,
  list_sort(list_filter(declarados, lambda x: NOT list_contains(usadas, x))) AS claves_ausentes
FROM pk, d"""

SOURCE_PROFILE_SQL = f"""WITH {RECORDS_CTE}, {LATEST_CATALOG_CTE},
t AS (SELECT {time_sql("(j->>'fecha_de_publicacion_del')")} AS t FROM rec)
SELECT (SELECT coalesce(max(n), 0) FROM cat)::BIGINT AS n_columnas, count(*) AS n_registros,
  min(t) AS fecha_min, max(t) AS fecha_max, count(*) FILTER (t IS NULL) AS n_fechas_nulas
FROM t"""

QUARTERLY_BACKFILL_SQL = f"""WITH {RECORDS_CTE}
SELECT periodo, CAST(regexp_extract(periodo, '^(\\d{{4}})_Q([1-4])$', 1) AS INTEGER) AS anio,
  CAST(regexp_extract(periodo, '^(\\d{{4}})_Q([1-4])$', 2) AS INTEGER) AS trimestre,
  desplazamiento, posicion, {FIELDS}
FROM rec WHERE regexp_full_match(periodo, '\\d{{4}}_Q[1-4]')"""

_SEM_FIELDS = FIELDS.replace(
    "j->>'fecha_de_publicacion_del' AS fecha_de_publicacion_del",
    time_sql("(j->>'fecha_de_publicacion_del')") + " AS fecha_de_publicacion_del",
)

SEMESTER_BACKFILL_SQL = f"""WITH {RECORDS_CTE}
SELECT periodo, CAST(regexp_extract(periodo, '^(\\d{{4}})_S([12])$', 1) AS INTEGER) AS anio,
  CAST(regexp_extract(periodo, '^(\\d{{4}})_S([12])$', 2) AS INTEGER) AS semestre,
  desplazamiento, posicion, {_SEM_FIELDS}
FROM rec WHERE regexp_full_match(periodo, '\\d{{4}}_S[12]')"""

ARCHIVE_UNION_SQL = f"""WITH {RECORDS_CTE}
SELECT 'archivo' AS fuente, registro_id AS id, * FROM publicaciones
UNION ALL BY NAME
SELECT 'nuevo' AS fuente, registro_id AS id, * FROM publicaciones_nuevas
UNION ALL BY NAME
SELECT 'pagina' AS fuente, CAST(NULL AS BIGINT) AS id, periodo, desplazamiento, posicion, {FIELDS} FROM rec"""
