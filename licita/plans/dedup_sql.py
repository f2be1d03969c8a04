"""DuckDB statements of the dedup and audit jobs (see ``licita.plans.oracle``)."""

from licita.plans.oracle import (
    LAST,
    LATEST_AWARDS_CTE,
    LATEST_PROCESSES_CTE,
    PUB,
    RECENT_CTE,
    money_sql,
)
from licita.schema import AWARD_KEY, PROCESS_KEY, SOURCE_FIELDS

LATEST_PER_PROCESS_SQL = f"WITH {LATEST_PROCESSES_CTE} SELECT * EXCLUDE (publicado) FROM l"
LATEST_PER_AWARD_SQL = f"WITH {LATEST_AWARDS_CTE} SELECT * EXCLUDE (publicado) FROM f"

DUPLICATE_KEYS_PROCESS_SQL = f"""WITH {RECENT_CTE}
SELECT id_del_proceso, count(*) AS filas FROM r GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_KEYS_AWARD_SQL = f"""WITH {RECENT_CTE}
SELECT id_del_proceso, id_adjudicacion, count(*) AS filas FROM r GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_ROWS_SQL = f"""WITH {RECENT_CTE},
k AS (SELECT id_del_proceso, count(*) AS n FROM r GROUP BY ALL HAVING count(*) > 1)
SELECT r.* EXCLUDE (publicado, version), k.n AS filas_clave
FROM r JOIN k ON r.id_del_proceso IS NOT DISTINCT FROM k.id_del_proceso"""


def _differing_sql(keys) -> str:
    fields = sorted(c for c in SOURCE_FIELDS if c not in keys)
    flags = ", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in fields)
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""WITH {RECENT_CTE}
SELECT {key_list}, count(*) AS filas,
  list_filter([{flags}], lambda x: x IS NOT NULL) AS columnas
FROM r WHERE {not_null} GROUP BY {key_list} HAVING count(*) > 1"""


DIFFERING_COLUMNS_PROCESS_SQL = _differing_sql(PROCESS_KEY)
DIFFERING_COLUMNS_AWARD_SQL = _differing_sql(AWARD_KEY)

# Each R row with whether the process dedup (kp) and the award dedup (ka) keep it.
FLAGS_CTE = (
    RECENT_CTE
    + """,
flags AS (
  SELECT *,
    (id_del_proceso IS NOT NULL AND row_number() OVER (
       PARTITION BY id_del_proceso ORDER BY version DESC NULLS LAST, registro_id DESC) = 1) AS kp,
    (id_del_proceso IS NOT NULL AND id_adjudicacion IS NOT NULL AND row_number() OVER (
       PARTITION BY id_del_proceso, id_adjudicacion
       ORDER BY version DESC NULLS LAST, registro_id DESC) = 1) AS ka
  FROM r
)"""
)

DEDUP_SUMMARY_SQL = f"""WITH {FLAGS_CTE}
SELECT 'proceso' AS grano, count(*) AS antes, count(*) FILTER (kp) AS despues,
  count(*) FILTER (NOT kp) AS eliminadas FROM flags
UNION ALL
SELECT 'adjudicacion', count(*), count(*) FILTER (ka), count(*) FILTER (NOT ka) FROM flags"""

COMPARE_DEDUP_GRAINS_SQL = f"""WITH {FLAGS_CTE}
SELECT count(*) FILTER (NOT kp) AS eliminadas_a, count(*) FILTER (NOT ka) AS eliminadas_b,
  count(*) FILTER (NOT kp AND ka) AS solo_a, count(*) FILTER (kp AND NOT ka) AS solo_b,
  count(*) FILTER (NOT kp AND NOT ka) AS ambas
FROM flags"""

REMOVED_ROWS_BY_GRAIN_SQL = f"""WITH {FLAGS_CTE}
SELECT registro_id, id_del_proceso, id_adjudicacion,
  CASE WHEN NOT kp AND NOT ka THEN 'ambas' WHEN NOT kp THEN 'solo_proceso'
       ELSE 'solo_adjudicacion' END AS eliminada_por
FROM flags WHERE NOT kp OR NOT ka"""

MISSING_KEYS_SQL = f"""WITH {LATEST_PROCESSES_CTE}
SELECT DISTINCT id_del_proceso FROM r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.id_del_proceso IS NOT DISTINCT FROM r.id_del_proceso)"""

FACT_UNIQUENESS_CHECK_SQL = f"""WITH {LATEST_AWARDS_CTE},
p AS (SELECT count(*) AS n FROM f GROUP BY id_del_proceso),
a AS (SELECT count(*) AS n FROM f GROUP BY id_del_proceso, id_adjudicacion)
SELECT 'proceso' AS grano, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS filas_repetidas FROM p
UNION ALL
SELECT 'adjudicacion', coalesce(sum(n) FILTER (n > 1), 0)::BIGINT FROM a"""

VERSIONS_OF_PROCESS_SQL = f"""WITH w AS (
  SELECT id_del_proceso AS wanted FROM publicaciones WHERE id_del_proceso IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, id_del_proceso LIMIT 1
), v AS (
  SELECT p.*, coalesce({LAST}, {PUB}) AS version FROM publicaciones p JOIN w ON p.id_del_proceso = w.wanted
)
SELECT *, CAST(row_number() OVER (ORDER BY version DESC NULLS LAST, registro_id DESC) AS INTEGER) AS orden
FROM v"""

DEDUP_AUDIT_REPORT_SQL = f"""WITH {FLAGS_CTE},
dp AS (SELECT count(*) AS v FROM (SELECT id_del_proceso FROM r GROUP BY ALL HAVING count(*) > 1)),
da AS (SELECT count(*) AS v FROM (SELECT id_del_proceso, id_adjudicacion FROM r GROUP BY ALL HAVING count(*) > 1)),
fp AS (SELECT coalesce(sum(n) FILTER (n > 1), 0) AS v FROM (
  SELECT count(*) AS n FROM flags WHERE ka GROUP BY id_del_proceso)),
fa AS (SELECT coalesce(sum(n) FILTER (n > 1), 0) AS v FROM (
  SELECT count(*) AS n FROM flags WHERE ka GROUP BY id_del_proceso, id_adjudicacion)),
c AS (SELECT count(*) AS antes, count(*) FILTER (kp) AS dp, count(*) FILTER (ka) AS da,
  count(*) FILTER (NOT kp AND ka) AS sp, count(*) FILTER (kp AND NOT ka) AS sa,
  count(*) FILTER (NOT kp AND NOT ka) AS am FROM flags)
SELECT grano, medida, CAST(valor AS BIGINT) AS valor FROM (
  SELECT 'proceso' AS grano, 'filas_antes' AS medida, antes AS valor FROM c
  UNION ALL SELECT 'proceso', 'filas_despues', dp FROM c
  UNION ALL SELECT 'proceso', 'filas_eliminadas', antes - dp FROM c
  UNION ALL SELECT 'proceso', 'claves_duplicadas', v FROM dp
  UNION ALL SELECT 'proceso', 'filas_con_clave_repetida_en_hecho', v FROM fp
  UNION ALL SELECT 'adjudicacion', 'filas_antes', antes FROM c
  UNION ALL SELECT 'adjudicacion', 'filas_despues', da FROM c
  UNION ALL SELECT 'adjudicacion', 'filas_eliminadas', antes - da FROM c
  UNION ALL SELECT 'adjudicacion', 'claves_duplicadas', v FROM da
  UNION ALL SELECT 'adjudicacion', 'filas_con_clave_repetida_en_hecho', v FROM fa
  UNION ALL SELECT 'ambas', 'solo_proceso', sp FROM c
  UNION ALL SELECT 'ambas', 'solo_adjudicacion', sa FROM c
  UNION ALL SELECT 'ambas', 'ambas', am FROM c)"""

_COMPARED = sorted(f for f in SOURCE_FIELDS if f not in AWARD_KEY)
_CHANGED = ", ".join(
    f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER w THEN '{f}' END" for f in _COMPARED
)

AWARD_VERSION_HISTORY_SQL = f"""WITH v AS (
  SELECT *, coalesce({LAST}, {PUB}) AS version, {money_sql('valor_total_adjudicacion')} AS valor
  FROM publicaciones WHERE id_del_proceso IS NOT NULL AND id_adjudicacion IS NOT NULL
)
SELECT registro_id, id_del_proceso, id_adjudicacion, CAST(row_number() OVER w AS INTEGER) AS orden, version,
  CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{_CHANGED}], lambda c: c IS NOT NULL) END AS cambios,
  valor - lag(valor) OVER w AS cambio_valor
FROM v
WINDOW w AS (PARTITION BY id_del_proceso, id_adjudicacion ORDER BY version NULLS FIRST, registro_id)"""
