"""Household survey jobs: weighted indicators, income inequality, code cleaning, and the
relation between awarded value per inhabitant and poverty across departments."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.functions.numbers import money
from licita.functions.text import match_key, pad_code, title_word
from licita.operators.inequality import concentration_index, weighted_gini
from licita.operators.joins import small_side
from licita.plans.analytics import departments, value_by_department_name
from licita.plans.common import SURVEY, TERRITORIES, archive, latest_awards
from licita.schema import STAR_CUTOFF
from licita.session import job_dir
from licita.sources.tables import read_table


def households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows with department codes padded to 2 digits and municipality codes to 5."""
    s = read_table(spark, tables_dir, SURVEY)
    return s.withColumns(
        {
            "codigo_departamento": pad_code("codigo_departamento", 2),
            "codigo_municipio": pad_code("codigo_municipio", 5),
        }
    )


def _weighted(value, weight="factor_expansion", where=None):
    w = F.col(weight)
    if where is not None:
        return F.sum(F.when(where, w * value))
    return F.sum(w * value)


def survey_weighted_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department and year: households, expanded households, weighted mean income,
    weighted poverty rate and weighted share with water access."""
    h = households(spark, tables_dir)
    w = F.col("factor_expansion")
    has_income = F.col("ingreso_total").isNotNull()
    agua_known = F.col("acceso_agua").isNotNull()
    per = h.groupBy("codigo_departamento", "anio").agg(
        F.count(F.lit(1)).alias("hogares"),
        F.sum(w).alias("hogares_expandidos"),
        _weighted(F.col("ingreso_total"), where=has_income).alias("_wy"),
        F.sum(F.when(has_income, w)).alias("_wi"),
        _weighted(F.col("pobre")).alias("_wp"),
        F.sum(F.when(F.col("acceso_agua"), w)).alias("_wa"),
        F.sum(F.when(agua_known, w)).alias("_wk"),
    )
    return per.select(
        "codigo_departamento",
        "anio",
        "hogares",
        "hogares_expandidos",
        (F.col("_wy") / F.col("_wi")).alias("ingreso_medio"),
        (F.col("_wp") / F.col("hogares_expandidos")).alias("tasa_pobreza"),
        F.when(F.col("_wk").isNotNull(), F.coalesce(F.col("_wa"), F.lit(0.0)) / F.col("_wk")).alias(
            "agua"
        ),
    )


def income_gini_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted Gini index of household income per department (zero incomes kept)."""
    h = households(spark, tables_dir).where(F.col("ingreso_total").isNotNull())
    return weighted_gini(
        h, ["codigo_departamento"], "ingreso_total", "factor_expansion", "hogar_id", "hogares"
    )


def territory_code_cleaning(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Padded territory codes and tidy zone names per household, matched to the lookup;
    unmatched households are written to a quarantine table."""
    s = read_table(spark, tables_dir, SURVEY)
    cleaned = s.select(
        "hogar_id",
        pad_code("codigo_departamento", 2).alias("departamento_limpio"),
        pad_code("codigo_municipio", 5).alias("municipio_limpio"),
        title_word("zona").alias("zona_limpia"),
    )
    towns = read_table(spark, tables_dir, TERRITORIES).select(
        F.col("codigo_municipio").alias("_mun"),
        F.col("codigo_departamento").alias("_dep"),
        F.lit(True).alias("_hit"),
    )
    towns = small_side(towns)
    joined = cleaned.join(
        towns,
        (cleaned["municipio_limpio"] == towns["_mun"])
        & (cleaned["departamento_limpio"] == towns["_dep"]),
        "left",
    )
    out = joined.select(
        "hogar_id",
        "departamento_limpio",
        "municipio_limpio",
        "zona_limpia",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("coincide"),
    )
    path = out_dir or job_dir(spark, "codigos")
    out.write.mode("overwrite").parquet(os.path.join(path, "hogares"))
    written = spark.read.parquet(os.path.join(path, "hogares"))
    written.where(~F.col("coincide")).write.mode("overwrite").parquet(
        os.path.join(path, "cuarentena")
    )
    return written


def department_features(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Per department of the lookup: awarded value per inhabitant (null without matched
    awards), weighted poverty rate, weighted mean income and weighted urban share over all
    survey years."""
    f = latest_awards(archive(spark, tables_dir), cutoff).withColumn(
        "valor", money("valor_total_adjudicacion")
    )
    spent = value_by_department_name(f)
    d = departments(spark, tables_dir).join(spent, "_clave", "left")
    h = households(spark, tables_dir)
    w = F.col("factor_expansion")
    has_income = F.col("ingreso_total").isNotNull()
    urban = F.lower(F.trim("zona")) == "urbano"
    survey = h.groupBy("codigo_departamento").agg(
        (F.sum(w * F.col("pobre")) / F.sum(w)).alias("tasa"),
        (F.sum(F.when(has_income, w * F.col("ingreso_total"))) / F.sum(F.when(has_income, w))).alias(
            "ingreso_medio"
        ),
        (F.sum(F.when(urban, w)) / F.sum(w)).alias("cuota_urbana"),
    )
    return d.join(survey, "codigo_departamento", "left").select(
        "codigo_departamento",
        (F.col("valor").cast("double") / F.col("poblacion")).alias("per_capita"),
        "tasa",
        "ingreso_medio",
        F.coalesce(F.col("cuota_urbana"), F.lit(0.0)).alias("cuota_urbana"),
    )


def spending_vs_poverty_correlation(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Pearson correlation and least-squares slope of the poverty rate on awarded value per
    inhabitant across departments having both."""
    x = department_features(spark, tables_dir, cutoff).where(
        F.col("per_capita").isNotNull() & F.col("tasa").isNotNull()
    )
    return x.agg(
        F.count(F.lit(1)).alias("departamentos"),
        F.corr("per_capita", "tasa").alias("correlacion"),
        F.regr_slope("tasa", "per_capita").alias("pendiente"),
    )


def spending_concentration_by_poverty(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Concentration index of awarded value across departments ranked from the highest survey
    poverty rate to the lowest, each department weighted by its population.

    The index is one minus twice the area under the concentration curve (cumulative share of
    awarded value against cumulative share of population, poorest departments first): negative
    when spending leans toward the poorer departments, positive when it leans toward the better
    off, zero when every inhabitant receives the same. Departments of the lookup with a poverty
    rate take part; one without matched awards counts with zero value. Ties in the rate are
    ranked by department code.

    """
    f = latest_awards(archive(spark, tables_dir), cutoff).withColumn(
        "valor", money("valor_total_adjudicacion")
    )
    spent = value_by_department_name(f)
    d = departments(spark, tables_dir).join(spent, "_clave", "left")
    h = households(spark, tables_dir)
    w = F.col("factor_expansion")
    rate = h.groupBy("codigo_departamento").agg(
        (F.sum(w * F.col("pobre")) / F.sum(w)).alias("tasa")
    )
    ranked = (
        d.join(rate, "codigo_departamento", "inner")
        .where(F.col("tasa").isNotNull() & (F.col("poblacion") > 0))
        .select(
            "codigo_departamento",
            "tasa",
            "poblacion",
            F.coalesce(F.col("valor"), F.lit(0)).alias("valor"),
        )
    )
    index = concentration_index(
        ranked,
        [F.col("tasa").desc(), F.col("codigo_departamento").asc()],
        "valor",
        "poblacion",
    )
    return index.select(
        F.col("unidades").alias("departamentos"),
        F.col("peso").cast("bigint").alias("poblacion"),
        F.col("valor").cast("decimal(38,2)").alias("valor"),
        "indice_concentracion",
    )


CATEGORY = "codigo_principal_de_categoria"


def spending_poverty_correlation_by_category(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """For each main category code of the latest award versions: across the departments of the
    territory lookup with a survey poverty rate, the Pearson correlation between awarded value
    per inhabitant in that category (zero where the department has no matched award in it) and
    the poverty rate, and the least-squares slope of the rate on that value.

    A department without awards in a category adds zero to the category's sums of x, x^2 and
    x*y, so those sums run only over the (department, category) pairs that have awards, and the
    sums of the rate over all departments are taken once: no department-by-category grid is
    built. Null when a side has no spread.
    """
    f = (
        latest_awards(archive(spark, tables_dir), cutoff)
        .where(F.col(CATEGORY).isNotNull())
        .withColumn("valor", money("valor_total_adjudicacion"))
    )
    per_text = f.groupBy("departamento_entidad", CATEGORY).agg(F.sum("valor").alias("_v"))
    spent = per_text.groupBy(match_key("departamento_entidad").alias("_clave"), CATEGORY).agg(
        F.sum("_v").alias("_v")
    )
    h = households(spark, tables_dir)
    w = F.col("factor_expansion")
    rate = h.groupBy("codigo_departamento").agg(
        (F.sum(w * F.col("pobre")) / F.sum(w)).alias("tasa")
    )
    places = (
        departments(spark, tables_dir)
        .join(rate, "codigo_departamento", "inner")
        .where(F.col("tasa").isNotNull() & (F.col("poblacion") > 0))
        .select("_clave", F.col("poblacion").cast("double").alias("_n"), "tasa")
    )
    n, sy, syy = places.agg(
        F.count(F.lit(1)), F.sum("tasa"), F.sum(F.col("tasa") * F.col("tasa"))
    ).first()
    if not n:
        return spark.createDataFrame(
            [],
            f"{CATEGORY} string, departamentos bigint, departamentos_con_gasto bigint, "
            "correlacion double, pendiente double",
        )
    pairs = spent.join(small_side(places), "_clave", "left").withColumn(
        "_x", F.coalesce(F.col("_v").cast("double"), F.lit(0.0)) / F.col("_n")
    )
    sums = pairs.groupBy(CATEGORY).agg(
        F.count_if(F.col("tasa").isNotNull()).alias("departamentos_con_gasto"),
        F.coalesce(F.sum("_x"), F.lit(0.0)).alias("_sx"),
        F.coalesce(F.sum(F.col("_x") * F.col("_x")), F.lit(0.0)).alias("_sxx"),
        F.coalesce(F.sum(F.col("_x") * F.col("tasa")), F.lit(0.0)).alias("_sxy"),
    )
    cov = F.lit(float(n)) * F.col("_sxy") - F.col("_sx") * F.lit(float(sy))
    var_x = F.lit(float(n)) * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    var_y = float(n) * float(syy) - float(sy) * float(sy)
    corr = F.when((var_x > 0) & F.lit(var_y > 0), cov / F.sqrt(var_x * F.lit(var_y)))
    slope = F.when(var_x > 0, cov / var_x)
    return sums.select(
        CATEGORY,
        F.lit(int(n)).cast("bigint").alias("departamentos"),
        F.col("departamentos_con_gasto").cast("bigint").alias("departamentos_con_gasto"),
        corr.alias("correlacion"),
        slope.alias("pendiente"),
    )


REGRESSORS = ["per_capita", "ingreso_medio", "cuota_urbana"]


def spending_poverty_regression(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Ordinary least squares of the department poverty rate on awarded value per inhabitant,
    weighted mean income and urban share: one row per term with its coefficient, standard
    error, t and p values, plus the fit's R^2, adjusted R^2 and number of departments."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    x = department_features(spark, tables_dir, cutoff).dropna(subset=["tasa", *REGRESSORS])
    data = VectorAssembler(inputCols=REGRESSORS, outputCol="features").transform(x)
    model = LinearRegression(
        featuresCol="features", labelCol="tasa", solver="normal", regParam=0.0
    ).fit(data)
    s = model.summary
    terms = REGRESSORS + ["intercepto"]
    coefs = [float(c) for c in model.coefficients] + [float(model.intercept)]
    rows = []
    for i, name in enumerate(terms):
        rows.append(
            (
                name,
                coefs[i],
                float(s.coefficientStandardErrors[i]),
                float(s.tValues[i]),
                float(s.pValues[i]),
                float(s.r2),
                float(s.r2adj),
                int(s.numInstances),
            )
        )
    schema = (
        "termino string, coeficiente double, error_estandar double, valor_t double, "
        "valor_p double, r2 double, r2_ajustado double, departamentos bigint"
    )
    return spark.createDataFrame(rows, schema)
