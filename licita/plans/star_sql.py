"""DuckDB statements of the star jobs (see ``licita.plans.oracle``)."""

from licita.operators.star import ALL_DIMENSIONS, TIME
from licita.plans.oracle import LAST, LATEST_AWARDS_CTE, PUB, counter_sql, dimension_sql, money_sql
from licita.schema import COUNTER_FIELDS, MONEY_FIELDS

DIMENSION_SQL = {
    d.name: dimension_sql(d.id_col, d.attributes) for d in ALL_DIMENSIONS if d.name != TIME.name
}

TIME_DIMENSION_SQL = f"""WITH {LATEST_AWARDS_CTE},
d AS (SELECT DISTINCT CAST(publicado AS DATE) AS fecha FROM f)
SELECT row_number() OVER (ORDER BY fecha) AS tiempo_id, fecha,
  CAST(year(fecha) AS INTEGER) AS anio, CAST(quarter(fecha) AS INTEGER) AS trimestre,
  CAST(month(fecha) AS INTEGER) AS mes, CAST(day(fecha) AS INTEGER) AS dia
FROM d"""


def _fact_sql() -> str:
    joins, ids = [], []
    for d in ALL_DIMENSIONS:
        alias = f"d_{d.name}"
        if d.name == TIME.name:
            src = f"({TIME_DIMENSION_SQL.replace('WITH ', 'WITH ', 1)})"
            cond = f"{alias}.fecha = CAST(f.publicado AS DATE)"
        else:
            src = f"({DIMENSION_SQL[d.name]})"
            cond = " AND ".join(
                f"f.{s} IS NOT DISTINCT FROM {alias}.{t}" for s, t in d.attributes.items()
            )
        joins.append(f"LEFT JOIN {src} AS {alias} ON {cond}")
        ids.append(f"{alias}.{d.id_col}")
    measures = ", ".join(
        [money_sql("f.precio_base") + " AS precio_base",
         money_sql("f.valor_total_adjudicacion") + " AS valor_total_adjudicacion"]
        + [counter_sql(f"f.{c}") + f" AS {c}" for c in
           ("numero_de_lotes", "proveedores_invitados", "respuestas_al_procedimiento",
            "visualizaciones_del")]
    )
    return (
        f"WITH {LATEST_AWARDS_CTE}\nSELECT f.id_del_proceso, f.id_adjudicacion, {measures}, "
        + ", ".join(ids)
        + ", f.estado_del_procedimiento, f.id_estado_del_procedimiento FROM f\n"
        + "\n".join(joins)
    )


FACT_SQL = _fact_sql()

AWARDED_BY_DEPARTMENT_QUARTER_SQL = f"""WITH {LATEST_AWARDS_CTE}
SELECT departamento_entidad, CAST(year(publicado) AS INTEGER) AS anio,
  CAST(quarter(publicado) AS INTEGER) AS trimestre,
  CAST(sum({money_sql('valor_total_adjudicacion')}) AS DECIMAL(38,2)) AS valor_adjudicado,
  count(*) AS procesos
FROM f GROUP BY ALL"""


def _updated_fact_sql() -> str:
    """The fact after the fetched rows: members of the first star keep their ids, new ones follow."""
    ctes, joins, ids = [], [], []
    for d in ALL_DIMENSIONS:
        own = {"CAST(publicado AS DATE)": "fecha"} if d.name == TIME.name else d.attributes
        order = "fecha" if d.name == TIME.name else "pair.p, pair.a"
        tuples = ", ".join(f"{src} AS {dst}" for src, dst in own.items())
        names = list(own.values())
        same = " AND ".join(f"x.{n} IS NOT DISTINCT FROM o.{n}" for n in names)
        old = TIME_DIMENSION_SQL if d.name == TIME.name else DIMENSION_SQL[d.name]
        ctes.append(f"""o_{d.name} AS ({old}),
n_{d.name} AS (
  SELECT *, (SELECT max({d.id_col}) FROM o_{d.name}) + row_number() OVER (ORDER BY {order}) AS {d.id_col} FROM (
    SELECT {', '.join(names)}, min({{'p': id_del_proceso, 'a': id_adjudicacion}}) AS pair
    FROM (SELECT {tuples}, id_del_proceso, id_adjudicacion FROM f1) GROUP BY {', '.join(names)}) x
  WHERE NOT EXISTS (SELECT 1 FROM o_{d.name} o WHERE {same})
),
d_{d.name} AS (
  SELECT {', '.join(names)}, {d.id_col} FROM o_{d.name} UNION ALL SELECT {', '.join(names)}, {d.id_col} FROM n_{d.name}
)""")
        match = " AND ".join(f"({src}) IS NOT DISTINCT FROM d_{d.name}.{dst}" for src, dst in own.items())
        for src in d.attributes:
            match = match.replace(f"({src})", f"(f1.{src})")
        joins.append(f"LEFT JOIN d_{d.name} ON {match}")
        ids.append(f"d_{d.name}.{d.id_col}")
    measures = [money_sql(f"f1.{c}") + f" AS {c}" for c in MONEY_FIELDS]
    measures += [counter_sql(f"f1.{c}") + f" AS {c}" for c in COUNTER_FIELDS]
    both = " UNION ALL BY NAME ".join(
        f"SELECT *, {i} AS nuevo FROM {table}" for i, table in enumerate(["publicaciones", "publicaciones_nuevas"])
    )
    return f"""WITH f1 AS (
  SELECT *, {PUB} AS publicado FROM ({both})
  WHERE {PUB} >= TIMESTAMP '2025-01-01' AND id_del_proceso IS NOT NULL AND id_adjudicacion IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_del_proceso, id_adjudicacion
    ORDER BY coalesce({LAST}, {PUB}) DESC NULLS LAST, registro_id DESC, nuevo) = 1
),
{', '.join(ctes)}
SELECT f1.id_del_proceso, f1.id_adjudicacion, {', '.join(measures + ids)},
  f1.estado_del_procedimiento, f1.id_estado_del_procedimiento
FROM f1 {' '.join(joins)}"""


UPDATED_FACT_SQL = _updated_fact_sql()
