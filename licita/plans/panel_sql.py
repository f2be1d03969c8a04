"""DuckDB statement of the panel of departments and years."""

from licita.plans.analytics_sql import key_sql
from licita.plans.oracle import LAST, PUB, money_sql

TERRITORY_YEAR_PANEL_SQL = f"""WITH v AS (
  SELECT *, {PUB} AS publicado, row_number() OVER (
    PARTITION BY id_del_proceso, id_adjudicacion
    ORDER BY coalesce({LAST}, {PUB}) DESC NULLS LAST, registro_id DESC) AS orden
  FROM publicaciones
  WHERE {PUB} IS NOT NULL AND id_del_proceso IS NOT NULL AND id_adjudicacion IS NOT NULL
),
gasto AS (
  SELECT {key_sql('departamento_entidad')} AS clave, year(publicado) AS anio,
    sum({money_sql('valor_total_adjudicacion')}) AS valor
  FROM v WHERE orden = 1 GROUP BY 1, 2
),
dep AS (
  SELECT codigo_departamento, any_value(departamento) AS departamento, sum(poblacion) AS poblacion,
    {key_sql('any_value(departamento)')} AS clave
  FROM territorios GROUP BY 1
),
enc AS (
  SELECT lpad(codigo_departamento, CAST(greatest(2, length(codigo_departamento)) AS INTEGER), '0') AS codigo_departamento, anio,
    sum(factor_expansion * pobre) / sum(factor_expansion) AS tasa_pobreza,
    sum(factor_expansion * ingreso_total) / sum(factor_expansion) FILTER (ingreso_total IS NOT NULL) AS ingreso_medio
  FROM encuesta_hogares GROUP BY 1, 2
)
SELECT d.codigo_departamento, d.departamento, a.anio,
  CAST(coalesce(g.valor, 0) AS DECIMAL(38,2)) AS valor,
  CAST(coalesce(g.valor, 0) AS DOUBLE) / d.poblacion AS per_capita,
  e.tasa_pobreza, e.ingreso_medio, e.tasa_pobreza - antes.tasa_pobreza AS cambio_pobreza
FROM dep d CROSS JOIN (SELECT DISTINCT anio FROM encuesta_hogares) a
LEFT JOIN gasto g ON g.clave = d.clave AND g.anio = a.anio
LEFT JOIN enc e ON e.codigo_departamento = d.codigo_departamento AND e.anio = a.anio
LEFT JOIN enc antes ON antes.codigo_departamento = d.codigo_departamento AND antes.anio = a.anio - 1"""
