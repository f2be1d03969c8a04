"""DuckDB SQL that states what the jobs return, over views named like the tables.

These are independent statements of the same rules, used by the test suite to check the Spark
jobs. The snippets below spell the parsing rules once; each query constant builds on them.
"""

# Time text: yyyy-MM-dd with optional THH:mm:ss, fraction and Z; anything else is null.
TIME_TEXT_RE = r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?"
MONEY_RE = r"-?\d+(\.\d{1,2})?"
COUNTER_RE = r"-?\d+(\.0+)?"


def time_sql(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{TIME_TEXT_RE}') "
        f"THEN try_cast(regexp_replace({c}, 'Z$', '') AS TIMESTAMP) END)"
    )


def money_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{MONEY_RE}') THEN try_cast({c} AS DECIMAL(24,2)) END)"


def counter_sql(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{COUNTER_RE}') "
        f"THEN try_cast(regexp_replace({c}, '\\.0+$', '') AS BIGINT) END)"
    )


PUB = time_sql("fecha_de_publicacion_del")
LAST = time_sql("fecha_de_ultima_publicaci")

# Rows published since the 2025-01-01 cutoff, with parsed publication and version times.
RECENT_CTE = f"""
r AS (
  SELECT *, {PUB} AS publicado, coalesce({LAST}, {PUB}) AS version
  FROM publicaciones
  WHERE {PUB} >= TIMESTAMP '2025-01-01'
)"""

# Latest version per (process, award) pair among recent rows: the star's input.
LATEST_AWARDS_CTE = (
    RECENT_CTE
    + """,
f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_del_proceso, id_adjudicacion
      ORDER BY version DESC NULLS LAST, registro_id DESC) AS rn
    FROM r WHERE id_del_proceso IS NOT NULL AND id_adjudicacion IS NOT NULL)
  WHERE rn = 1
)"""
)

LATEST_PROCESSES_CTE = (
    RECENT_CTE
    + """,
l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_del_proceso ORDER BY version DESC NULLS LAST, registro_id DESC) AS rn
    FROM r WHERE id_del_proceso IS NOT NULL)
  WHERE rn = 1
)"""
)


def dimension_sql(id_col: str, attrs: dict[str, str]) -> str:
    """Members of a tuple dimension numbered by their first (process, award) pair."""
    group = ", ".join(attrs)
    sel = ", ".join(f"{src} AS {dst}" for src, dst in attrs.items())
    return f"""WITH {LATEST_AWARDS_CTE},
m AS (
  SELECT {group}, min({{'p': id_del_proceso, 'a': id_adjudicacion}}) AS first_pair
  FROM f GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_pair.p, first_pair.a) AS {id_col}, {sel} FROM m"""
