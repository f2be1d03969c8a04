"""DuckDB statements of the analytics and survey jobs (see ``licita.plans.oracle``).

The Gini statements use the pairwise definition directly, an independent check of the sorted
running-sum form the Spark jobs use.
"""

from licita.plans.oracle import (
    LATEST_AWARDS_CTE,
    LATEST_PROCESSES_CTE,
    counter_sql,
    money_sql,
    time_sql,
)

VALUE = money_sql("valor_total_adjudicacion")


def key_sql(c: str) -> str:
    return f"strip_accents(lower(trim({c})))"


SPENDING_BY_CATEGORY_QUARTER_SQL = f"""WITH {LATEST_AWARDS_CTE}
SELECT codigo_principal_de_categoria, CAST(year(publicado) AS INTEGER) AS anio,
  CAST(quarter(publicado) AS INTEGER) AS trimestre, CAST(sum({VALUE}) AS DECIMAL(38,2)) AS valor,
  count(*) FILTER ({VALUE} > 0) AS adjudicaciones
FROM f GROUP BY 1, 2, 3"""

TOP_SUPPLIERS_BY_AWARD_SQL = f"""WITH {LATEST_AWARDS_CTE},
p AS (SELECT nit_del_proveedor_adjudicado AS nit, CAST(sum({VALUE}) AS DECIMAL(38,2)) AS total,
        count(*) AS adjudicaciones, count(DISTINCT codigo_entidad) AS entidades
      FROM f WHERE nit_del_proveedor_adjudicado IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, nit) AS INTEGER) AS rango, *
  FROM p) WHERE rango <= 100"""

AWARDS_BY_MODALITY_YEAR_SQL = f"""WITH {LATEST_AWARDS_CTE},
p AS (SELECT modalidad_de_contratacion, CAST(year(publicado) AS INTEGER) AS anio,
        count(DISTINCT id_del_proceso) AS procesos, CAST(sum({VALUE}) AS DECIMAL(38,2)) AS valor
      FROM f GROUP BY 1, 2)
SELECT *, CASE WHEN sum(valor) OVER (PARTITION BY anio) <> 0
  THEN CAST(valor AS DOUBLE) / CAST(sum(valor) OVER (PARTITION BY anio) AS DOUBLE) END AS participacion
FROM p"""

SUPPLIER_CONCENTRATION_BY_ENTITY_SQL = f"""WITH {LATEST_AWARDS_CTE},
v AS (SELECT codigo_entidad, nit_del_proveedor_adjudicado AS nit, {VALUE} AS v FROM f
      WHERE {VALUE} > 0 AND nit_del_proveedor_adjudicado IS NOT NULL),
s AS (SELECT codigo_entidad, nit, sum(v) AS v FROM v GROUP BY 1, 2),
t AS (SELECT codigo_entidad, sum(v) AS total FROM s GROUP BY 1)
SELECT s.codigo_entidad, CAST(t.total AS DECIMAL(38,2)) AS total, count(*) AS proveedores,
  sum(power(CAST(s.v AS DOUBLE) / CAST(t.total AS DOUBLE), 2)) AS hhi,
  max(CAST(s.v AS DOUBLE) / CAST(t.total AS DOUBLE)) AS cuota_max
FROM s JOIN t ON s.codigo_entidad IS NOT DISTINCT FROM t.codigo_entidad
GROUP BY s.codigo_entidad, t.total"""

COMPETITION_BY_MODALITY_SQL = f"""WITH {LATEST_PROCESSES_CTE},
c AS (SELECT modalidad_de_contratacion, {counter_sql('respuestas_al_procedimiento')} AS resp,
        {counter_sql('proveedores_invitados')} AS inv FROM l)
SELECT modalidad_de_contratacion, count(*) AS procesos, avg(resp) AS respuestas_media,
  avg(inv) AS invitados_media, count(*) FILTER (resp IN (0, 1)) AS sin_competencia
FROM c GROUP BY 1"""

_DEPARTMENTS = f"""
dep AS (SELECT codigo_departamento, first(departamento) AS departamento,
          CAST(sum(poblacion) AS BIGINT) AS poblacion, {key_sql('first(departamento)')} AS clave
        FROM territorios GROUP BY 1),
spent AS (SELECT {key_sql('departamento_entidad')} AS clave, sum({VALUE}) AS valor FROM f GROUP BY 1)"""

TERRITORIAL_SPENDING_PER_CAPITA_SQL = f"""WITH {LATEST_AWARDS_CTE}, {_DEPARTMENTS}
SELECT codigo_departamento, departamento, poblacion,
  CAST(coalesce(valor, 0) AS DECIMAL(38,2)) AS valor,
  CAST(coalesce(valor, 0) AS DOUBLE) / poblacion AS per_capita
FROM dep LEFT JOIN spent USING (clave)"""

SPENDING_GAP_INDICATOR_SQL = f"""WITH {LATEST_AWARDS_CTE}, {_DEPARTMENTS},
j AS (SELECT codigo_departamento, CAST(coalesce(valor, 0) AS DOUBLE) AS v, poblacion
      FROM dep LEFT JOIN spent USING (clave))
SELECT codigo_departamento, v / sum(v) OVER () AS cuota_gasto,
  poblacion / sum(poblacion) OVER () AS cuota_poblacion,
  v / sum(v) OVER () - poblacion / sum(poblacion) OVER () AS brecha
FROM j"""

SPENDING_GINI_ACROSS_MUNICIPALITIES_SQL = f"""WITH {LATEST_AWARDS_CTE},
spent AS (SELECT {key_sql('departamento_entidad')} AS dk, {key_sql('ciudad_entidad')} AS mk,
            sum({VALUE}) AS v FROM f GROUP BY 1, 2),
x AS (SELECT t.codigo_departamento, t.codigo_municipio, CAST(coalesce(s.v, 0) AS DOUBLE) AS x
      FROM territorios t LEFT JOIN spent s
        ON s.dk = {key_sql('t.departamento')} AND s.mk = {key_sql('t.municipio')}),
pairs AS (SELECT a.codigo_departamento, sum(abs(a.x - b.x)) AS d
          FROM x a JOIN x b USING (codigo_departamento) GROUP BY 1),
m AS (SELECT codigo_departamento, count(*) AS n, avg(x) AS mean FROM x GROUP BY 1)
SELECT codigo_departamento, n AS municipios,
  CASE WHEN mean <> 0 THEN d / (2 * n * n * mean) END AS gini
FROM m JOIN pairs USING (codigo_departamento)"""

ENTITY_NAME_VARIANTS_SQL = """SELECT codigo_entidad, list_sort(list(DISTINCT entidad)) AS variantes,
  count(*) AS filas,
  count(DISTINCT trim(regexp_replace(strip_accents(lower(entidad)), '\\s+', ' ', 'g'))) AS normalizadas
FROM publicaciones WHERE codigo_entidad IS NOT NULL AND entidad IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT entidad) > 1"""

SUPPLIER_TAX_ID_CLEANING_SQL = """WITH c AS (
  SELECT *, nullif(regexp_replace(split_part(nit_del_proveedor_adjudicado, '-', 1), '[^0-9]', '', 'g'), '')
    AS nit_limpio
  FROM publicaciones WHERE nit_del_proveedor_adjudicado IS NOT NULL)
SELECT nit_limpio, list_sort(list(DISTINCT nit_del_proveedor_adjudicado)) AS formas, count(*) AS filas,
  count(DISTINCT nombre_del_proveedor) AS nombres
FROM c WHERE nit_limpio IS NOT NULL GROUP BY 1
HAVING count(DISTINCT nit_del_proveedor_adjudicado) > 1 OR count(DISTINCT nombre_del_proveedor) > 1"""

# Exact forms of the two approximate jobs, for tolerance checks.
EXACT_DISTINCT_SUPPLIERS_SQL = """SELECT departamento_entidad,
  count(DISTINCT nit_del_proveedor_adjudicado) AS proveedores, count(*) AS filas
FROM publicaciones WHERE nit_del_proveedor_adjudicado IS NOT NULL GROUP BY 1"""

AWARD_VALUES_BY_MODALITY_SQL = f"""WITH {LATEST_AWARDS_CTE}
SELECT modalidad_de_contratacion, {VALUE} AS valor FROM f
WHERE {VALUE} IS NOT NULL AND {VALUE} <> 0"""

_HOUSEHOLDS = """
h AS (SELECT * REPLACE (
        CASE WHEN length(codigo_departamento) >= 2 THEN codigo_departamento
             ELSE lpad(codigo_departamento, 2, '0') END AS codigo_departamento,
        CASE WHEN length(codigo_municipio) >= 5 THEN codigo_municipio
             ELSE lpad(codigo_municipio, 5, '0') END AS codigo_municipio)
      FROM encuesta_hogares)"""

SURVEY_WEIGHTED_INDICATORS_SQL = f"""WITH {_HOUSEHOLDS}
SELECT codigo_departamento, anio, count(*) AS hogares, sum(factor_expansion) AS hogares_expandidos,
  sum(factor_expansion * ingreso_total) FILTER (ingreso_total IS NOT NULL)
    / sum(factor_expansion) FILTER (ingreso_total IS NOT NULL) AS ingreso_medio,
  sum(factor_expansion * pobre) / sum(factor_expansion) AS tasa_pobreza,
  coalesce(sum(factor_expansion) FILTER (acceso_agua), 0)
    / sum(factor_expansion) FILTER (acceso_agua IS NOT NULL) AS agua
FROM h GROUP BY 1, 2"""

INCOME_GINI_BY_DEPARTMENT_SQL = f"""WITH {_HOUSEHOLDS},
y AS (SELECT codigo_departamento, ingreso_total AS y, factor_expansion AS w FROM h
      WHERE ingreso_total IS NOT NULL),
pairs AS (SELECT a.codigo_departamento, sum(a.w * b.w * abs(a.y - b.y)) AS d
          FROM y a JOIN y b USING (codigo_departamento) GROUP BY 1),
m AS (SELECT codigo_departamento, count(*) AS hogares, sum(w) AS wt, sum(w * y) / sum(w) AS mean
      FROM y GROUP BY 1)
SELECT codigo_departamento, hogares, CASE WHEN mean <> 0 THEN d / (2 * wt * wt * mean) END AS gini
FROM m JOIN pairs USING (codigo_departamento)"""

TERRITORY_CODE_CLEANING_SQL = f"""WITH {_HOUSEHOLDS}
SELECT hogar_id, codigo_departamento AS departamento_limpio, codigo_municipio AS municipio_limpio,
  upper(substr(trim(zona), 1, 1)) || lower(substr(trim(zona), 2)) AS zona_limpia,
  EXISTS (SELECT 1 FROM territorios t WHERE t.codigo_municipio = h.codigo_municipio
          AND t.codigo_departamento = h.codigo_departamento) AS coincide
FROM h"""

SPENDING_VS_POVERTY_CORRELATION_SQL = f"""WITH {LATEST_AWARDS_CTE}, {_DEPARTMENTS}, {_HOUSEHOLDS},
pov AS (SELECT codigo_departamento, sum(factor_expansion * pobre) / sum(factor_expansion) AS tasa
        FROM h GROUP BY 1),
x AS (SELECT CAST(valor AS DOUBLE) / poblacion AS per_capita, tasa
      FROM dep LEFT JOIN spent USING (clave) JOIN pov USING (codigo_departamento)
      WHERE valor IS NOT NULL AND tasa IS NOT NULL)
SELECT count(*) AS departamentos, corr(per_capita, tasa) AS correlacion,
  regr_slope(tasa, per_capita) AS pendiente FROM x"""

SPENDING_CONCENTRATION_BY_POVERTY_SQL = f"""WITH {LATEST_AWARDS_CTE}, {_DEPARTMENTS}, {_HOUSEHOLDS},
pov AS (SELECT codigo_departamento, sum(factor_expansion * pobre) / sum(factor_expansion) AS tasa
        FROM h GROUP BY 1),
x AS (SELECT codigo_departamento, tasa, poblacion, coalesce(valor, 0) AS valor
      FROM dep LEFT JOIN spent USING (clave) JOIN pov USING (codigo_departamento)
      WHERE tasa IS NOT NULL AND poblacion > 0),
curve AS (SELECT *,
            sum(poblacion) OVER (ORDER BY tasa DESC, codigo_departamento) / sum(poblacion) OVER ()
              AS p,
            CAST(sum(valor) OVER (ORDER BY tasa DESC, codigo_departamento) AS DOUBLE)
              / CAST(sum(valor) OVER () AS DOUBLE) AS l
          FROM x),
steps AS (SELECT *, (p - coalesce(lag(p) OVER (ORDER BY tasa DESC, codigo_departamento), 0))
            * (l + coalesce(lag(l) OVER (ORDER BY tasa DESC, codigo_departamento), 0)) AS trapecio
          FROM curve)
SELECT count(*) AS departamentos, CAST(sum(poblacion) AS BIGINT) AS poblacion,
  CAST(sum(valor) AS DECIMAL(38,2)) AS valor,
  CASE WHEN sum(valor) <> 0 THEN 1 - sum(trapecio) END AS indice_concentracion
FROM steps"""

SPENDING_POVERTY_CORRELATION_BY_CATEGORY_SQL = f"""WITH {LATEST_AWARDS_CTE}, {_HOUSEHOLDS},
dep AS (SELECT codigo_departamento, CAST(sum(poblacion) AS BIGINT) AS poblacion,
          {key_sql('first(departamento)')} AS clave FROM territorios GROUP BY 1),
pov AS (SELECT codigo_departamento, sum(factor_expansion * pobre) / sum(factor_expansion) AS tasa
        FROM h GROUP BY 1),
places AS (SELECT clave, poblacion, tasa FROM dep JOIN pov USING (codigo_departamento)
           WHERE tasa IS NOT NULL AND poblacion > 0),
cats AS (SELECT DISTINCT codigo_principal_de_categoria FROM f
         WHERE codigo_principal_de_categoria IS NOT NULL),
spent AS (SELECT {key_sql('departamento_entidad')} AS clave, codigo_principal_de_categoria,
            sum({VALUE}) AS valor
          FROM f WHERE codigo_principal_de_categoria IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT c.codigo_principal_de_categoria, p.tasa,
           CAST(coalesce(s.valor, 0) AS DOUBLE) / p.poblacion AS x, s.clave IS NOT NULL AS con_gasto
         FROM cats c CROSS JOIN places p
         LEFT JOIN spent s ON s.clave = p.clave
           AND s.codigo_principal_de_categoria = c.codigo_principal_de_categoria)
SELECT codigo_principal_de_categoria, count(*) AS departamentos,
  count(*) FILTER (con_gasto) AS departamentos_con_gasto,
  CASE WHEN var_pop(x) > 0 AND var_pop(tasa) > 0 THEN corr(x, tasa) END AS correlacion,
  CASE WHEN var_pop(x) > 0 THEN regr_slope(tasa, x) END AS pendiente
FROM grid GROUP BY 1"""

AWARDS_BY_BUYER_MUNICIPALITY_SQL = f"""WITH {LATEST_AWARDS_CTE},
spent AS (SELECT {key_sql('departamento_entidad')} AS dk, {key_sql('ciudad_entidad')} AS mk,
            sum({VALUE}) AS v, count(*) AS n FROM f GROUP BY 1, 2)
SELECT t.codigo_departamento, t.codigo_municipio, t.departamento, t.municipio, t.poblacion,
  CAST(coalesce(s.v, 0) AS DECIMAL(38,2)) AS valor, coalesce(s.n, 0) AS adjudicaciones,
  CAST(coalesce(s.v, 0) AS DOUBLE) / t.poblacion AS per_capita
FROM territorios t LEFT JOIN spent s
  ON s.dk = {key_sql('t.departamento')} AND s.mk = {key_sql('t.municipio')}"""

SUPPLIER_LOCATION_MISMATCH_SQL = f"""WITH {LATEST_AWARDS_CTE},
dep AS (SELECT codigo_departamento, first(departamento) AS departamento,
          {key_sql('first(departamento)')} AS clave FROM territorios GROUP BY 1),
k AS (SELECT {key_sql('departamento_entidad')} AS clave,
        {key_sql('departamento_entidad')} <> {key_sql('departamento_proveedor')} AS away,
        coalesce({VALUE}, 0) AS v
      FROM f WHERE departamento_entidad IS NOT NULL AND departamento_proveedor IS NOT NULL
        AND {key_sql('departamento_entidad')} <> 'no definido'
        AND {key_sql('departamento_proveedor')} <> 'no definido'),
a AS (SELECT clave, count(*) AS n, count(*) FILTER (away) AS n_away, sum(v) AS total,
        coalesce(sum(v) FILTER (away), 0) AS total_away FROM k GROUP BY 1)
SELECT codigo_departamento, departamento, coalesce(n, 0) AS adjudicaciones,
  coalesce(n_away, 0) AS fuera, CAST(coalesce(total, 0) AS DECIMAL(38,2)) AS valor,
  CAST(coalesce(total_away, 0) AS DECIMAL(38,2)) AS valor_fuera,
  CASE WHEN coalesce(n, 0) > 0 THEN n_away / n END AS cuota_fuera,
  CASE WHEN coalesce(total, 0) <> 0 THEN CAST(total_away AS DOUBLE) / CAST(total AS DOUBLE) END
    AS cuota_valor_fuera
FROM dep LEFT JOIN a USING (clave)"""

AWARD_LEAD_TIME_BY_MODALITY_SQL = f"""WITH {LATEST_AWARDS_CTE},
d AS (SELECT modalidad_de_contratacion, CAST(year(publicado) AS INTEGER) AS anio,
        date_diff('day', CAST(publicado AS DATE),
                  CAST({time_sql('fecha_adjudicacion')} AS DATE)) AS dias
      FROM f WHERE {time_sql('fecha_adjudicacion')} IS NOT NULL)
SELECT modalidad_de_contratacion, anio, count(*) FILTER (dias >= 0) AS adjudicaciones,
  avg(dias) FILTER (dias >= 0) AS dias_media, max(dias) FILTER (dias >= 0) AS dias_max,
  CASE WHEN count(*) FILTER (dias >= 0) > 0
    THEN (count(*) FILTER (dias BETWEEN 0 AND 30)) / (count(*) FILTER (dias >= 0)) END
    AS cuota_rapidas,
  count(*) FILTER (dias < 0) AS invertidas
FROM d GROUP BY 1, 2"""
