"""Star schema jobs: the eight dimensions, the fact, the whole build and its integrity check,
and the flagship question of how much was awarded per buyer department and quarter."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.functions.numbers import money
from licita.operators.star import (
    ALL_DIMENSIONS,
    CATEGORY,
    CONTRACT_TYPE,
    DIMENSIONS_BY_NAME,
    ENTITY,
    ENTITY_LOCATION,
    MODALITY,
    SUPPLIER,
    SUPPLIER_LOCATION,
    TIME,
    available_dimensions,
    build_dimension,
    build_dimensions,
    extend_dimensions,
    fact_table,
    integrity_report,
    with_publication_day,
)
from licita.operators.latest import latest_per_key, newest_first, non_null_keys
from licita.operators.upsert import read_if_present
from licita.plans.common import FETCHED, archive, latest_awards, recent_versions
from licita.schema import AWARD_KEY, LOAD_FIELDS, PROCESS_KEY, STAR_CUTOFF
from licita.session import job_dir, materialise
from licita.sources.files import read_mixed_files
from licita.sources.tables import read_table


class StarCheckError(RuntimeError):
    """The built star breaks one of its invariants."""


def build_star(latest: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the star's input, its dimensions and the fact under ``out_dir``, in that order, and check
    the fact. All tables are rebuilt together, since member ids are reassigned on each build.
    Dimensions and measures whose columns the input lacks are left out.

    The input is written first: it feeds all outputs, and reading it back cuts the lineage
    so a lost executor recomputes from the written table, not from the raw archive.
    """
    spark = latest.sparkSession
    entrada = os.path.join(out_dir, "entrada")
    latest.write.mode("overwrite").parquet(entrada)
    base = spark.read.parquet(entrada)
    dims: dict[str, DataFrame] = {}
    for name, members in build_dimensions(base, available_dimensions(base)).items():
        path = os.path.join(out_dir, f"D_{name}")
        members.write.mode("overwrite").parquet(path)
        dims[name] = spark.read.parquet(path)
    fact_path = os.path.join(out_dir, "F_proceso")
    fact_table(base, dims).write.mode("overwrite").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    _require(star_checks(fact), out_dir)
    return {"fact": fact, "latest": base, **{f"D_{k}": v for k, v in dims.items()}}


def stored_star(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of a star that ``build_star`` or ``update_star`` wrote, but for its checks."""
    tables = {"fact": "F_proceso", "latest": "entrada"} | {f"D_{d.name}": f"D_{d.name}" for d in ALL_DIMENSIONS}
    found = {name: read_if_present(spark, os.path.join(out_dir, path)) for name, path in tables.items()}
    return {name: table for name, table in found.items() if table is not None}


def update_star(
    spark: SparkSession, stored_dir: str, arriving: DataFrame, out_dir: str, cutoff: str = STAR_CUTOFF
) -> dict[str, DataFrame]:
    """Bring the star at ``stored_dir`` up to date with arriving rows and write it to ``out_dir``, a new
    folder, so that a run that stops midway leaves the stored star whole.

    Dimension members keep their ids, and new ones follow. Only awards with arriving rows are looked up
    anew; the other fact rows are taken over. Of equal versions the larger load id counts, then the stored
    row, so updating again with the same rows changes nothing.
    """
    star = stored_star(spark, stored_dir)
    fresh = with_publication_day(non_null_keys(recent_versions(arriving, cutoff), AWARD_KEY))
    touched = materialise(fresh.select(*AWARD_KEY).distinct())
    held = star["latest"].join(touched, AWARD_KEY, "left_semi").withColumn("_nuevo", F.lit(0))
    both = held.unionByName(fresh.select(*star["latest"].columns).withColumn("_nuevo", F.lit(1)))
    order = [*newest_first(), F.col("_nuevo").asc()]
    current = materialise(latest_per_key(both, AWARD_KEY, order).drop("_nuevo"))

    written = {}

    def write(name: str, path: str, table: DataFrame) -> DataFrame:
        table.write.parquet(os.path.join(out_dir, path))
        written[name] = spark.read.parquet(os.path.join(out_dir, path))
        return written[name]

    stored = {name.removeprefix("D_"): table for name, table in star.items() if name.startswith("D_")}
    dims = {
        name: write(f"D_{name}", f"D_{name}", table) for name, table in extend_dimensions(current, stored).items()
    }
    untouched = [star[name].join(touched, AWARD_KEY, "left_anti") for name in ("latest", "fact")]
    write("latest", "entrada", untouched[0].unionByName(current))
    fact = write("fact", "F_proceso", untouched[1].unionByName(fact_table(current, dims)))
    _require(star_checks(fact), out_dir)
    return written


def _require(checks: DataFrame, out_dir: str) -> None:
    """Write the checks and stop when one of them fails."""
    path = os.path.join(out_dir, "chequeos")
    checks.write.mode("overwrite").parquet(path)
    failed = checks.sparkSession.read.parquet(path).where("not cumple").select("chequeo").collect()
    if failed:
        raise StarCheckError("star checks failed: " + ", ".join(r.chequeo for r in failed))


def star_checks(fact: DataFrame) -> DataFrame:
    """Named checks of the fact: no null foreign key, and rows sharing a key at each grain
    (zero required at award grain; at process grain it is reported)."""
    ids = [d.id_col for d in ALL_DIMENSIONS if d.id_col in fact.columns]
    any_null = F.lit(False)
    for c in ids:
        any_null = any_null | F.col(c).isNull()
    nulls = fact.agg(F.count_if(any_null).alias("valor")).select(
        F.lit("claves_nulas").alias("chequeo"), "valor", (F.col("valor") == 0).alias("cumple")
    )
    out = nulls
    for grain, keys in (("proceso", PROCESS_KEY), ("adjudicacion", AWARD_KEY)):
        shared = repeated_rows(fact, keys).select(
            F.lit(f"filas_repetidas_{grain}").alias("chequeo"),
            "valor",
            ((F.col("valor") == 0) | F.lit(grain == "proceso")).alias("cumple"),
        )
        out = out.unionByName(shared)
    return out


def repeated_rows(df: DataFrame, keys) -> DataFrame:
    """One row, ``valor``: rows whose key (null-safe) is shared by another row."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias(
            "valor"
        )
    )


def dim_entity(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF) -> DataFrame:
    """Buyer entity dimension over the latest award versions."""
    return build_dimension(latest_awards(archive(spark, tables_dir), cutoff), ENTITY)


def dim_supplier(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF) -> DataFrame:
    """Supplier dimension (tax id renamed ``nit``); unawarded rows form the all-null member."""
    return build_dimension(latest_awards(archive(spark, tables_dir), cutoff), SUPPLIER)


def dim_time(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF) -> DataFrame:
    """Observed publication days with calendar parts, ids in date order."""
    return build_dimension(latest_awards(archive(spark, tables_dir), cutoff), TIME)


def dim_entity_location(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Distinct (department, city) of buyers."""
    return build_dimension(latest_awards(archive(spark, tables_dir), cutoff), ENTITY_LOCATION)


def dim_supplier_location(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Distinct (department, city) of suppliers."""
    return build_dimension(latest_awards(archive(spark, tables_dir), cutoff), SUPPLIER_LOCATION)


def dim_category(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF) -> DataFrame:
    """Distinct main category codes."""
    return build_dimension(latest_awards(archive(spark, tables_dir), cutoff), CATEGORY)


def dim_modality(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF) -> DataFrame:
    """Distinct (procurement method, justification) pairs."""
    return build_dimension(latest_awards(archive(spark, tables_dir), cutoff), MODALITY)


def dim_contract_type(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """Distinct (contract type, subtype) pairs."""
    return build_dimension(latest_awards(archive(spark, tables_dir), cutoff), CONTRACT_TYPE)


def star_schema_build(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Build and write the whole star; returns the fact as written."""
    out = out_dir or job_dir(spark, "estrella")
    return build_star(latest_awards(archive(spark, tables_dir), cutoff), out)["fact"]


def star_from_folder(
    spark: SparkSession, folder: str, cutoff: str = STAR_CUTOFF, out_dir: str | None = None
) -> dict[str, DataFrame]:
    """The star over a folder of archive files that may differ in columns and types, such as older
    downloads without some fields; returns its tables as written."""
    rows = read_mixed_files(spark, folder, keep_types=tuple(LOAD_FIELDS))
    return build_star(latest_awards(rows, cutoff), out_dir or job_dir(spark, "estrella"))


def fact_process(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """The fact table: one row per latest award version with typed measures and eight keys.

    The fact and its dimensions are written together, so the ids always agree.
    """
    return star_schema_build(spark, tables_dir, cutoff, out_dir)


def star_integrity_check(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Build the star, then check every fact key against its dimension and the attributes."""
    out = out_dir or job_dir(spark, "estrella")
    star = build_star(latest_awards(archive(spark, tables_dir), cutoff), out)
    dims = {d.name: star[f"D_{d.name}"] for d in ALL_DIMENSIONS}
    return integrity_report(star["latest"], star["fact"], dims)


def star_incremental_update(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Build and store the star over the archive, then bring it up to date with the fetched rows;
    returns the updated fact. Dimension ids already in use stay as they are."""
    out = out_dir or job_dir(spark, "estrella-al-dia")
    first, updated = os.path.join(out, "antes"), os.path.join(out, "despues")
    build_star(latest_awards(archive(spark, tables_dir), cutoff), first)
    return update_star(spark, first, read_table(spark, tables_dir, FETCHED), updated, cutoff)["fact"]


def awarded_by_quarter_and_department(latest: DataFrame) -> DataFrame:
    """Awarded value and award count per buyer department and publication quarter."""
    return latest.groupBy(
        "departamento_entidad",
        F.year("publicado").alias("anio"),
        F.quarter("publicado").alias("trimestre"),
    ).agg(
        F.sum(money("valor_total_adjudicacion")).cast("decimal(38,2)").alias("valor_adjudicado"),
        F.count(F.lit(1)).alias("procesos"),
    )


def awarded_by_department_quarter(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """How much was awarded per buyer department and quarter, counting only the latest version
    of each award."""
    return awarded_by_quarter_and_department(latest_awards(archive(spark, tables_dir), cutoff))
