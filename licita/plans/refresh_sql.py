"""DuckDB statements of the refresh and archive jobs (see ``licita.plans.oracle``)."""

from licita.plans.oracle import (
    LAST,
    PUB,
    counter_sql,
    money_sql,
    time_sql,
)
from licita.schema import COUNTER_FIELDS, DATE_FIELDS, MONEY_FIELDS, SOURCE_FIELDS

END = "TIMESTAMP '2026-08-12 23:59:59'"

REFRESH_WINDOW_SQL = f"""WITH m AS (
  SELECT max(t) AS m FROM (SELECT {PUB} AS t FROM publicaciones) WHERE t <= {END})
SELECT CAST(lb AS INTEGER) AS lookback_days,
  CAST(CAST(m AS DATE) + CAST(1 - lb AS INTEGER) AS TIMESTAMP) AS inicio, {END} AS fin
FROM m, (VALUES (0), (1)) v(lb)"""

_SAME = " AND ".join(f"p.{c} IS NOT DISTINCT FROM c.{c}" for c in SOURCE_FIELDS)

# The archive after the refresh with lookback 1 day: archived rows plus loaded fetched rows.
REFRESHED_CTE = f"""
m AS (SELECT max(t) AS m FROM (SELECT {PUB} AS t FROM publicaciones) WHERE t <= {END}),
w AS (SELECT CAST(CAST(m AS DATE) AS TIMESTAMP) AS lo FROM m),
cand AS (
  SELECT n.* FROM publicaciones_nuevas n, w
  WHERE {time_sql("n.fecha_de_publicacion_del")} <= {END}
    AND (w.lo IS NULL OR {time_sql("n.fecha_de_publicacion_del")} >= w.lo)),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(SOURCE_FIELDS)} ORDER BY registro_id) AS rn
    FROM cand) WHERE rn = 1),
loaded AS (SELECT * FROM firsts c WHERE NOT EXISTS (SELECT 1 FROM publicaciones p WHERE {_SAME})),
refreshed AS (
  SELECT 'archivo' AS origen, * FROM publicaciones
  UNION ALL SELECT 'nuevo' AS origen, * FROM loaded)"""

DAILY_REFRESH_SQL = f"WITH {REFRESHED_CTE}\nSELECT * FROM refreshed"

REFRESH_RECENT_DAYS_SQL = f"""WITH {REFRESHED_CTE}
SELECT CAST({PUB} AS DATE) AS dia, count(*) AS filas FROM refreshed
WHERE {PUB} IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 2"""

STAR_AFTER_REFRESH_SQL = f"""WITH {REFRESHED_CTE},
r AS (SELECT *, {PUB} AS publicado, coalesce({LAST}, {PUB}) AS version FROM refreshed
      WHERE {PUB} >= TIMESTAMP '2025-01-01'),
f AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id_del_proceso, id_adjudicacion
    ORDER BY version DESC NULLS LAST, registro_id DESC) AS rn
  FROM r WHERE id_del_proceso IS NOT NULL AND id_adjudicacion IS NOT NULL) WHERE rn = 1)
SELECT CAST(year(publicado) AS INTEGER) AS anio, CAST(quarter(publicado) AS INTEGER) AS trimestre,
  count(*) AS adjudicaciones,
  CAST(sum({money_sql('valor_total_adjudicacion')}) AS DECIMAL(38,2)) AS valor
FROM f GROUP BY 1, 2"""

LATE_ROWS_REPORT_SQL = f"""WITH m AS (SELECT max({PUB}) AS m FROM publicaciones),
late AS (SELECT n.*, CAST({time_sql("n.fecha_de_publicacion_del")} AS DATE) AS dia
         FROM publicaciones_nuevas n, m WHERE {time_sql("n.fecha_de_publicacion_del")} <= m.m)
SELECT c.registro_id, c.id_del_proceso, c.dia,
  CAST(date_diff('day', c.dia, CAST(c.cargado_en AS DATE)) AS INTEGER) AS retraso_dias,
  CASE WHEN EXISTS (SELECT 1 FROM publicaciones p WHERE {_SAME}) THEN 'repetida'
       WHEN EXISTS (SELECT 1 FROM publicaciones p WHERE p.id_del_proceso = c.id_del_proceso)
         THEN 'revision'
       ELSE 'tardia' END AS tipo
FROM late c"""

CURRENT_AWARDS_UPSERT_SQL = f"""WITH u AS (
  SELECT 'archivo' AS origen, *, coalesce({LAST}, {PUB}) AS version FROM publicaciones
  UNION ALL
  SELECT 'nuevo' AS origen, *, coalesce({LAST}, {PUB}) AS version FROM publicaciones_nuevas)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id_del_proceso, id_adjudicacion
    ORDER BY version DESC NULLS LAST, registro_id DESC) AS rn
  FROM u WHERE id_del_proceso IS NOT NULL AND id_adjudicacion IS NOT NULL)
WHERE rn = 1"""


def _typed_cols() -> str:
    parsed = {c: time_sql(c) for c in DATE_FIELDS}
    parsed.update({c: money_sql(c) for c in MONEY_FIELDS})
    parsed.update({c: counter_sql(c) for c in COUNTER_FIELDS})
    return ", ".join(f"{e} AS {c}" for c, e in parsed.items())


ARCHIVE_REPARTITION_SQL = f"""SELECT * REPLACE ({_typed_cols()}),
  CAST(year({PUB}) AS INTEGER) AS anio, CAST(quarter({PUB}) AS INTEGER) AS trimestre
FROM publicaciones WHERE {PUB} IS NOT NULL"""

TRIAL_BATCH_ROUNDTRIP_SQL = f"""SELECT *, {PUB} AS fecha_publicacion FROM publicaciones
ORDER BY {PUB} ASC NULLS LAST, registro_id LIMIT 50000"""
