"""DuckDB statements of the profiling jobs (see ``licita.plans.oracle``)."""

from licita.plans.oracle import PUB, counter_sql, money_sql, time_sql
from licita.schema import COUNTER_FIELDS, DATE_FIELDS, MONEY_FIELDS, SOURCE_FIELDS


def _shape(t: str) -> str:
    return (
        f"SELECT '{t}' AS tabla, count(*) AS filas, (SELECT count(*) FROM information_schema.columns "
        f"WHERE table_name = '{t}')::INTEGER AS columnas FROM {t}"
    )


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    _shape(t) for t in ("publicaciones", "publicaciones_nuevas", "paginas_api")
)

DATE_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS columna, min({time_sql(c)}) AS minimo, max({time_sql(c)}) AS maximo "
    f"FROM publicaciones"
    for c in DATE_FIELDS
)

NULL_DATE_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS columna, count(*) FILTER ({c} IS NULL) AS ausentes, "
    f"count(*) FILTER ({c} IS NOT NULL AND {time_sql(c)} IS NULL) AS malformadas, "
    f"count(*) FILTER ({time_sql(c)} IS NULL) AS nulas FROM publicaciones"
    for c in DATE_FIELDS
)

DAILY_COUNTS_SQL = f"""SELECT CAST(t AS DATE) AS dia, count(*) AS filas
FROM (SELECT {PUB} AS t FROM publicaciones) WHERE t IS NOT NULL GROUP BY 1"""

ROWS_PER_PERIOD_SQL = f"""WITH t AS (SELECT {PUB} AS t FROM publicaciones)
SELECT 'trimestre' AS grano, printf('%d_Q%d', year(t), quarter(t)) AS etiqueta,
  count(*) AS filas, count(DISTINCT CAST(t AS DATE)) AS dias FROM t WHERE t IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'semestre', printf('%d_S%d', year(t), CASE WHEN month(t) <= 6 THEN 1 ELSE 2 END),
  count(*), count(DISTINCT CAST(t AS DATE)) FROM t WHERE t IS NOT NULL GROUP BY 1, 2"""

EXACT_DUPLICATE_ROWS_SQL = f"""SELECT min(registro_id) AS primer_registro, count(*) AS copias,
  list_sort(list(DISTINCT archivo)) AS archivos
FROM publicaciones GROUP BY {", ".join(SOURCE_FIELDS)} HAVING count(*) > 1"""

ORDERED_PAGE_SQL = f"""SELECT * FROM (
  SELECT p.*, row_number() OVER (ORDER BY {PUB} ASC NULLS LAST, registro_id) AS posicion
  FROM publicaciones p)
WHERE posicion > 100000 AND posicion <= 200000"""

QUARTER_RANGES_SQL = f"""WITH s AS (
  SELECT unnest(generate_series(TIMESTAMP '2015-01-01 00:00:00', TIMESTAMP '2026-08-09 23:59:59.999',
    INTERVAL 3 MONTH)) AS inicio
), p AS (
  SELECT CAST(row_number() OVER (ORDER BY inicio) - 1 AS INTEGER) AS k, inicio,
    least(inicio + INTERVAL 3 MONTH - INTERVAL 1 DAY, TIMESTAMP '2026-08-09 23:59:59.999') AS fin,
    least(inicio + INTERVAL 3 MONTH, TIMESTAMP '2026-08-09 23:59:59.999') AS fin_exclusivo,
    printf('%d_Q%d', year(inicio), quarter(inicio)) AS etiqueta,
    inicio + INTERVAL 3 MONTH > TIMESTAMP '2026-08-09 23:59:59.999' AS ultimo
  FROM s
), t AS (SELECT {PUB} AS t FROM publicaciones)
SELECT k, inicio, fin, fin_exclusivo, etiqueta,
  (SELECT count(*) FROM t WHERE t.t >= p.inicio AND (t.t < p.fin_exclusivo OR (p.ultimo AND t.t <= p.fin_exclusivo))) AS registros
FROM p"""

SEMESTER_RANGES_SQL = f"""WITH b AS (SELECT min({PUB}) AS lo, max({PUB}) AS hi FROM publicaciones),
s AS (SELECT lo, hi, unnest(generate_series(date_trunc('year', lo)::TIMESTAMP, hi, INTERVAL 6 MONTH)) AS st FROM b WHERE lo IS NOT NULL)
SELECT CAST(year(st) AS INTEGER) AS anio, CASE WHEN month(st) <= 6 THEN 1 ELSE 2 END AS semestre,
  printf('%d_S%d', year(st), CASE WHEN month(st) <= 6 THEN 1 ELSE 2 END) AS etiqueta,
  greatest(st, lo) AS inicio, least(st + INTERVAL 6 MONTH - INTERVAL 1 MICROSECOND, hi) AS fin
FROM s WHERE st <= hi AND st + INTERVAL 6 MONTH - INTERVAL 1 MICROSECOND >= lo"""

ARCHIVE_FILE_AUDIT_SQL = f"""SELECT archivo, count(*) AS filas,
  CAST({" + ".join(f"(count({c}) = 0)::INTEGER" for c in SOURCE_FIELDS)} AS INTEGER) AS columnas_vacias,
  count(*) FILTER ({PUB} IS NULL) AS fechas_nulas, min({PUB}) AS fecha_min, max({PUB}) AS fecha_max,
  ends_with(archivo, '_redescarga.parquet') AS redescarga
FROM publicaciones GROUP BY archivo"""


def _typed_sql() -> str:
    parsed = {c: time_sql(c) for c in DATE_FIELDS}
    parsed.update({c: money_sql(c) for c in MONEY_FIELDS})
    parsed.update({c: counter_sql(c) for c in COUNTER_FIELDS})
    cols = ", ".join(f"{e} AS {c}" for c, e in parsed.items())
    bad = " OR ".join(f"({c} IS NOT NULL AND {e} IS NULL)" for c, e in parsed.items())
    return f"SELECT registro_id, {cols}, NOT ({bad}) AS valido FROM publicaciones"


TYPED_RECORDS_SQL = _typed_sql()
