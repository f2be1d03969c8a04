"""Departments over the survey's years: awarded value beside poverty, and models of how they relate."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.functions.numbers import money
from licita.functions.text import match_key
from licita.functions.timeparse import time_text
from licita.operators.joins import small_side
from licita.operators.latest import latest_per_key, with_version
from licita.operators.panel import two_way_slope
from licita.plans.analytics import departments
from licita.plans.common import archive
from licita.plans.survey import households, survey_weighted_indicators
from licita.schema import AWARD_KEY, PUBLISHED


def _value_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awarded value per department name and publication year over the latest version of every award
    with a publication date."""
    dated = archive(spark, tables_dir).withColumn("publicado", time_text(PUBLISHED)).where("publicado is not null")
    latest = latest_per_key(with_version(dated), AWARD_KEY)
    # First per spelling, so that names are folded once each.
    spelled = latest.groupBy("departamento_entidad", F.year("publicado").alias("anio")).agg(
        F.sum(money("valor_total_adjudicacion")).alias("valor")
    )
    return spelled.groupBy(match_key("departamento_entidad").alias("_clave"), "anio").agg(
        F.sum("valor").alias("valor")
    )


def territory_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per department of the territory lookup and year of the survey, whether or not it has
    awards or households: awarded value in all and per inhabitant, poverty rate, mean income and the
    change in the rate since the year before (null unless both years have one)."""
    surveyed = survey_weighted_indicators(spark, tables_dir).select(
        "codigo_departamento", "anio", "tasa_pobreza", "ingreso_medio"
    )
    years = surveyed.agg(F.collect_set("anio").alias("anios")).withColumn("_one", F.lit(1))
    grid = departments(spark, tables_dir).withColumn("_one", F.lit(1)).join(F.broadcast(years), "_one")
    grid = grid.select(
        "codigo_departamento", "departamento", "poblacion", "_clave", F.explode("anios").alias("anio")
    )
    rows = grid.join(_value_by_year(spark, tables_dir), ["_clave", "anio"], "left").join(
        surveyed, ["codigo_departamento", "anio"], "left"
    )
    value = F.coalesce("valor", F.lit(0)).cast("decimal(38,2)")
    by_year = Window.partitionBy("codigo_departamento").orderBy("anio")
    follows = F.lag("anio").over(by_year) == F.col("anio") - 1
    return rows.select(
        "codigo_departamento",
        "departamento",
        "anio",
        value.alias("valor"),
        (value.cast("double") / F.col("poblacion")).alias("per_capita"),
        "tasa_pobreza",
        "ingreso_medio",
        F.when(follows, F.col("tasa_pobreza") - F.lag("tasa_pobreza").over(by_year)).alias("cambio_pobreza"),
    )


def spending_effect_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the poverty rate moves with awarded value per inhabitant within a department, net of lasting
    differences between departments and of changes common to a year."""
    panel = territory_year_panel(spark, tables_dir).where("per_capita is not null and tasa_pobreza is not null")
    fit = two_way_slope(panel, "codigo_departamento", "anio", "per_capita", "tasa_pobreza")
    return spark.createDataFrame(
        [(fit.rows, fit.groups, fit.slope, fit.partial_r2)],
        "observaciones bigint, departamentos bigint, pendiente double, r2_parcial double",
    )


BASE_SCHOOLING = "Primaria"
NO_SCHOOLING_DATA = "Sin dato"


def household_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Households of the lookup's departments with a number per term of the poverty model, and the terms."""
    spent = territory_year_panel(spark, tables_dir).select(
        "codigo_departamento", "anio", F.log1p("per_capita").alias("gasto")
    )
    rows = households(spark, tables_dir).join(small_side(spent), ["codigo_departamento", "anio"]).withColumns(
        {
            "rural": (F.lower(F.trim("zona")) == "rural").cast("double"),
            "educacion": F.coalesce("educacion_jefe", F.lit(NO_SCHOOLING_DATA)),
        }
    )
    # The survey has few years and levels of schooling.
    levels = rows.agg(F.collect_set("anio").alias("anio"), F.collect_set("educacion").alias("educacion")).first()
    dummies = {f"anio={v}": F.col("anio") == v for v in sorted(levels.anio)[1:]}
    dummies |= {f"educacion={v}": F.col("educacion") == v for v in sorted(levels.educacion) if v != BASE_SCHOOLING}
    terms = ["personas", "edad_jefe", "rural", "gasto", *dummies]
    columns = [F.col(t).cast("double").alias(t) for t in terms[:4]]
    columns += [test.cast("double").alias(t) for t, test in dummies.items()]
    return rows.select("pobre", "factor_expansion", *columns), terms


def household_poverty_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-odds of a household's poverty by its own traits and public spending in its department, each
    household weighted by its expansion factor: one row per term with its odds ratio."""
    rows, terms = household_features(spark, tables_dir)
    data = VectorAssembler(inputCols=terms, outputCol="features").transform(rows)
    model = LogisticRegression(
        labelCol="pobre", weightCol="factor_expansion", regParam=0.0, maxIter=1000, tol=1e-12
    ).fit(data)
    found = [("constante", float(model.intercept)), *zip(terms, map(float, model.coefficients))]
    return spark.createDataFrame(found, "termino string, coeficiente double").withColumn(
        "razon", F.exp("coeficiente")
    )
