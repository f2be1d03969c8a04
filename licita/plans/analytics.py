"""Spending analytics over the latest award versions since the cutoff (``F``): by category,
supplier, method and territory, with concentration and inequality indices, plus cleaning
reports on buyer names and supplier tax ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.functions.numbers import money, whole_number
from licita.functions.text import clean_nit, fold_text, match_key
from licita.functions.timeparse import time_text
from licita.operators.inequality import herfindahl
from licita.plans.common import TERRITORIES, archive, latest_awards, latest_processes
from licita.schema import STAR_CUTOFF
from licita.sources.tables import read_table


def _latest(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    return latest_awards(archive(spark, tables_dir), cutoff).withColumn(
        "valor", money("valor_total_adjudicacion")
    )


def _sum_value(c: str = "valor") -> F.Column:
    return F.sum(c).cast("decimal(38,2)")


def spending_by_category_quarter(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Awarded value and awards with a positive value per main category and quarter."""
    f = _latest(spark, tables_dir, cutoff)
    return f.groupBy(
        "codigo_principal_de_categoria",
        F.year("publicado").alias("anio"),
        F.quarter("publicado").alias("trimestre"),
    ).agg(_sum_value().alias("valor"), F.count_if(F.col("valor") > 0).alias("adjudicaciones"))


def top_suppliers_by_award(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF, top: int = 100
) -> DataFrame:
    """The ``top`` suppliers (by exact tax id text) with the largest total awarded value."""
    f = _latest(spark, tables_dir, cutoff).where(F.col("nit_del_proveedor_adjudicado").isNotNull())
    per = f.groupBy(F.col("nit_del_proveedor_adjudicado").alias("nit")).agg(
        _sum_value().alias("total"),
        F.count(F.lit(1)).alias("adjudicaciones"),
        F.count_distinct("codigo_entidad").alias("entidades"),
    )
    order = [F.col("total").desc_nulls_last(), F.col("nit").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rango"),
        "nit",
        "total",
        "adjudicaciones",
        "entidades",
    )


DIRECT = "contratación directa"


def awards_by_modality_year(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Distinct processes, awarded value and its share of the year's total per procurement
    method and year; the share of direct contracting is its method's row."""
    f = _latest(spark, tables_dir, cutoff)
    per = f.groupBy("modalidad_de_contratacion", F.year("publicado").alias("anio")).agg(
        F.count_distinct("id_del_proceso").alias("procesos"), _sum_value().alias("valor")
    )
    year_total = F.sum("valor").over(Window.partitionBy("anio"))
    share = F.when(
        year_total.isNotNull() & (year_total != 0),
        F.col("valor").cast("double") / year_total.cast("double"),
    )
    return per.withColumn("participacion", share)


def supplier_concentration_by_entity(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Herfindahl index of each buyer's awarded value across its suppliers, and the top share."""
    f = _latest(spark, tables_dir, cutoff).where(
        (F.col("valor") > 0) & F.col("nit_del_proveedor_adjudicado").isNotNull()
    )
    return herfindahl(f, "codigo_entidad", "nit_del_proveedor_adjudicado", "valor")


def competition_by_modality(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Per procurement method over the latest version of each process: mean responses and
    invitations, and processes with at most one response."""
    lp = latest_processes(archive(spark, tables_dir), cutoff).withColumns(
        {
            "_resp": whole_number("respuestas_al_procedimiento"),
            "_inv": whole_number("proveedores_invitados"),
        }
    )
    return lp.groupBy("modalidad_de_contratacion").agg(
        F.count(F.lit(1)).alias("procesos"),
        F.avg("_resp").alias("respuestas_media"),
        F.avg("_inv").alias("invitados_media"),
        F.count_if(F.col("_resp").isin(0, 1)).alias("sin_competencia"),
    )


def departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory lookup rolled up to departments, with the name's match key."""
    t = read_table(spark, tables_dir, TERRITORIES)
    return t.groupBy("codigo_departamento").agg(
        F.first("departamento").alias("departamento"),
        F.sum("poblacion").cast("bigint").alias("poblacion"),
    ).withColumn("_clave", match_key("departamento"))


def value_by_department_name(f: DataFrame) -> DataFrame:
    """Awarded value per buyer department text, then per match key. Aggregating before the
    lookup join shrinks the fact side to one row per spelling."""
    per_text = f.groupBy("departamento_entidad").agg(F.sum("valor").alias("_v"))
    return per_text.groupBy(match_key("departamento_entidad").alias("_clave")).agg(
        F.sum("_v").alias("valor")
    )


def territorial_spending_per_capita(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Awarded value per inhabitant of each department of the territory lookup."""
    f = _latest(spark, tables_dir, cutoff)
    spent = value_by_department_name(f)
    d = departments(spark, tables_dir)
    joined = d.join(spent, "_clave", "left")
    valor = F.coalesce(F.col("valor"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "codigo_departamento",
        "departamento",
        "poblacion",
        valor.alias("valor"),
        F.try_divide(valor.cast("double"), F.col("poblacion")).alias("per_capita"),
    )


def spending_gap_indicator(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Share of matched awarded value minus share of population, per department."""
    per = territorial_spending_per_capita(spark, tables_dir, cutoff)
    everything = Window.partitionBy()
    gasto = F.col("valor").cast("double") / F.nullif(
        F.sum(F.col("valor").cast("double")).over(everything), F.lit(0.0)
    )
    pobl = F.col("poblacion").cast("double") / F.nullif(
        F.sum(F.col("poblacion").cast("double")).over(everything), F.lit(0.0)
    )
    out = per.select("codigo_departamento", gasto.alias("cuota_gasto"), pobl.alias("cuota_poblacion"))
    return out.withColumn("brecha", F.col("cuota_gasto") - F.col("cuota_poblacion"))


def spending_gini_across_municipalities(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Gini index of awarded value across the municipalities of each department (a
    municipality without matched awards counts as 0)."""
    f = _latest(spark, tables_dir, cutoff)
    per_text = f.groupBy("departamento_entidad", "ciudad_entidad").agg(F.sum("valor").alias("_v"))
    spent = per_text.groupBy(
        match_key("departamento_entidad").alias("_dep"), match_key("ciudad_entidad").alias("_mun")
    ).agg(F.sum("_v").alias("_v"))
    towns = read_table(spark, tables_dir, TERRITORIES).select(
        "codigo_departamento",
        "codigo_municipio",
        match_key("departamento").alias("_dep"),
        match_key("municipio").alias("_mun"),
    )
    x = towns.join(spent, ["_dep", "_mun"], "left").select(
        "codigo_departamento",
        "codigo_municipio",
        F.coalesce(F.col("_v").cast("double"), F.lit(0.0)).alias("x"),
    )
    w = Window.partitionBy("codigo_departamento").orderBy("x", "codigo_municipio")
    ranked = x.withColumn("_i", F.row_number().over(w))
    agg = ranked.groupBy("codigo_departamento").agg(
        F.count(F.lit(1)).alias("municipios"),
        F.sum("x").alias("_s"),
        F.sum(F.col("x") * (2 * F.col("_i") - 1)).alias("_a"),
    )
    n = F.col("municipios")
    gini = F.when(
        F.col("_s") != 0, (F.col("_a") - n * F.col("_s")) / (n * F.col("_s"))
    )
    return agg.select("codigo_departamento", "municipios", gini.alias("gini"))


def entity_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer codes whose name is written in two or more ways, and how many ways remain after
    folding case, accents and blanks."""
    df = archive(spark, tables_dir).where(
        F.col("codigo_entidad").isNotNull() & F.col("entidad").isNotNull()
    )
    per = df.groupBy("codigo_entidad").agg(
        F.array_sort(F.collect_set("entidad")).alias("variantes"),
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct(fold_text("entidad")).alias("normalizadas"),
    )
    return per.where(F.size("variantes") > 1)


def supplier_tax_id_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean supplier tax ids (drop the check digit and non-digits) and list the clean ids
    with two or more raw spellings or two or more supplier names."""
    df = archive(spark, tables_dir).where(F.col("nit_del_proveedor_adjudicado").isNotNull())
    clean = df.withColumn("nit_limpio", clean_nit("nit_del_proveedor_adjudicado")).where(
        F.col("nit_limpio").isNotNull()
    )
    per = clean.groupBy("nit_limpio").agg(
        F.array_sort(F.collect_set("nit_del_proveedor_adjudicado")).alias("formas"),
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("nombre_del_proveedor").alias("nombres"),
    )
    return per.where((F.size("formas") > 1) | (F.col("nombres") > 1))


def approx_distinct_suppliers_by_department(
    spark: SparkSession, tables_dir: str, relative_error: float = 0.02
) -> DataFrame:
    """Approximate distinct supplier tax ids per buyer department (HyperLogLog++), exact rows."""
    df = archive(spark, tables_dir).where(F.col("nit_del_proveedor_adjudicado").isNotNull())
    return df.groupBy("departamento_entidad").agg(
        F.approx_count_distinct("nit_del_proveedor_adjudicado", relative_error).alias(
            "proveedores"
        ),
        F.count(F.lit(1)).alias("filas"),
    )


def approx_award_value_quantiles(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles and 99th percentile of positive awarded values per method."""
    f = _latest(spark, tables_dir, cutoff).where(F.col("valor").isNotNull() & (F.col("valor") != 0))
    q = F.percentile_approx("valor", [0.25, 0.5, 0.75, 0.99], accuracy)
    per = f.groupBy("modalidad_de_contratacion").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select(
        "modalidad_de_contratacion",
        "n",
        *[F.col("q")[i].cast("decimal(24,2)").alias(name) for i, name in enumerate(
            ["p25", "p50", "p75", "p99"]
        )],
    )


def _known_place(c: str) -> F.Column:
    """A place is known when present and not the ``No Definido`` placeholder."""
    return F.col(c).isNotNull() & (match_key(c) != F.lit("no definido"))


def awards_by_buyer_municipality(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Awarded value, awards and value per inhabitant for every municipality of the territory
    lookup, matching the buyer's (department, city) text ignoring case and accents; a
    municipality without matched awards shows zero.

    The awards are summed per spelling, then per match key, before the join, so the lookup
    meets one row per place however many awards a place holds.
    """
    f = _latest(spark, tables_dir, cutoff)
    per_text = f.groupBy("departamento_entidad", "ciudad_entidad").agg(
        F.sum("valor").alias("_v"), F.count(F.lit(1)).alias("_n")
    )
    spent = per_text.groupBy(
        match_key("departamento_entidad").alias("_dep"), match_key("ciudad_entidad").alias("_mun")
    ).agg(F.sum("_v").alias("_v"), F.sum("_n").alias("_n"))
    towns = read_table(spark, tables_dir, TERRITORIES).select(
        "codigo_departamento",
        "codigo_municipio",
        "departamento",
        "municipio",
        "poblacion",
        match_key("departamento").alias("_dep"),
        match_key("municipio").alias("_mun"),
    )
    valor = F.coalesce(F.col("_v"), F.lit(0)).cast("decimal(38,2)")
    return towns.join(spent, ["_dep", "_mun"], "left").select(
        "codigo_departamento",
        "codigo_municipio",
        "departamento",
        "municipio",
        "poblacion",
        valor.alias("valor"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("adjudicaciones"),
        F.try_divide(valor.cast("double"), F.col("poblacion")).alias("per_capita"),
    )


def supplier_location_mismatch(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Per department of the territory lookup: awards whose buyer sits there and whose supplier
    sits in another department, and their share of the awards and of the awarded value.

    Only awards with both departments known count (present and not ``No Definido``); the two
    are compared ignoring case and accents. A department without such awards shows zeros.
    """
    f = _latest(spark, tables_dir, cutoff).where(
        _known_place("departamento_entidad") & _known_place("departamento_proveedor")
    )
    away = match_key("departamento_entidad") != match_key("departamento_proveedor")
    valor = F.coalesce(F.col("valor"), F.lit(0))
    per_text = f.groupBy("departamento_entidad", away.alias("_fuera")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(valor).alias("_v")
    )
    per_key = per_text.groupBy(match_key("departamento_entidad").alias("_clave")).agg(
        F.sum("_n").alias("adjudicaciones"),
        F.sum(F.when(F.col("_fuera"), F.col("_n")).otherwise(0)).alias("fuera"),
        F.sum("_v").alias("_total"),
        F.sum(F.when(F.col("_fuera"), F.col("_v")).otherwise(0)).alias("_fuera_v"),
    )
    d = departments(spark, tables_dir).select("codigo_departamento", "departamento", "_clave")
    j = d.join(per_key, "_clave", "left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(38,2)")
    fuera_v = F.coalesce(F.col("_fuera_v"), F.lit(0)).cast("decimal(38,2)")
    n = F.coalesce(F.col("adjudicaciones"), F.lit(0)).cast("bigint")
    n_away = F.coalesce(F.col("fuera"), F.lit(0)).cast("bigint")
    return j.select(
        "codigo_departamento",
        "departamento",
        n.alias("adjudicaciones"),
        n_away.alias("fuera"),
        total.alias("valor"),
        fuera_v.alias("valor_fuera"),
        F.when(n > 0, n_away.cast("double") / n.cast("double")).alias("cuota_fuera"),
        F.when(total != 0, fuera_v.cast("double") / total.cast("double")).alias(
            "cuota_valor_fuera"
        ),
    )


# Awards made within this many days of publication count as quick.
QUICK_AWARD_DAYS = 30


def award_lead_time_by_modality(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Days from publication to award per procurement method and publication year, over the
    latest award versions whose award date parses: awards, mean and longest wait, and the share
    awarded within ``QUICK_AWARD_DAYS`` days. Awards dated before their own publication are
    data errors; they are counted apart as ``invertidas`` and left out of the figures."""
    f = _latest(spark, tables_dir, cutoff)
    days = F.datediff(F.to_date(time_text("fecha_adjudicacion")), F.to_date("publicado"))
    d = f.select(
        "modalidad_de_contratacion", F.year("publicado").alias("anio"), days.alias("_d")
    ).where(F.col("_d").isNotNull())
    ok = F.col("_d") >= 0
    counted = F.count_if(ok)
    per = d.groupBy("modalidad_de_contratacion", "anio").agg(
        counted.alias("adjudicaciones"),
        F.avg(F.when(ok, F.col("_d"))).alias("dias_media"),
        F.max(F.when(ok, F.col("_d"))).alias("dias_max"),
        F.count_if(ok & (F.col("_d") <= QUICK_AWARD_DAYS)).alias("_rapidas"),
        F.count_if(~ok).alias("invertidas"),
    )
    share = F.when(
        F.col("adjudicaciones") > 0, F.col("_rapidas") / F.col("adjudicaciones")
    ).alias("cuota_rapidas")
    return per.select(
        "modalidad_de_contratacion",
        "anio",
        "adjudicaciones",
        "dias_media",
        "dias_max",
        share,
        "invertidas",
    )
