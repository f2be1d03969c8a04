"""Ingestion jobs over recorded API responses and metadata: records, reports, schema checks
and the period backfills that write the partitioned archive."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.functions.timeparse import time_text, utc_time
from licita.operators.upsert import read_if_present
from licita.plans.common import FETCHED, METADATA, PAGES, archive
from licita.schema import GEO_FIELD, PUBLISHED, SOURCE_FIELDS
from licita.session import job_dir, use_utc
from licita.sources import catalog, pages
from licita.sources.archive import write_partitions
from licita.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGES)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.records(pages.best_responses(_pages(spark, tables_dir)))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered record with the declared fields as text and ``geo`` as JSON."""
    return _records(spark, tables_dir).drop("pagina_id")


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per downloaded period: saved with its record count, empty, or failed with a status."""
    return pages.ingest_report(_pages(spark, tables_dir))


def column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per declared column of each metadata snapshot."""
    return catalog.column_catalog(read_table(spark, tables_dir, METADATA))


def page_edge_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered twice within a period because paging ordered on a non-unique date."""
    return pages.edge_repeats(pages.best_responses(_pages(spark, tables_dir)))


def nested_field_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields, nested ones included, in which records delivered for the same award differ."""
    return pages.field_differences(pages.best_complete_responses(_pages(spark, tables_dir)))


def latest_field_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names (``campo``) declared by the latest metadata snapshot."""
    snap = catalog.latest_snapshot(read_table(spark, tables_dir, METADATA))
    return catalog.column_catalog(snap).select("campo").where("campo is not null").distinct()


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful page with records: delivered keys missing from the latest declared
    catalog, and catalog fields no record of the page delivered."""
    responses = pages.successful(_pages(spark, tables_dir))
    keys = (
        pages.record_maps(responses)
        .select("pagina_id", "periodo", F.explode_outer(F.map_keys("r")).alias("clave"))
        .distinct()
    )
    names = latest_field_names(spark, tables_dir)
    declared = F.broadcast(
        names.agg(F.array_sort(F.collect_set("campo")).alias("declarados")).withColumn(
            "_one", F.lit(1)
        )
    )
    per_page = keys.groupBy("pagina_id", "periodo").agg(
        F.array_sort(F.collect_set("clave")).alias("usadas")
    )
    joined = per_page.withColumn("_one", F.lit(1)).join(declared, "_one")
    return joined.select(
        "pagina_id",
        "periodo",
        F.array_sort(F.array_except("usadas", "declarados")).alias("claves_extra"),
        F.array_sort(F.array_except("declarados", "usadas")).alias("claves_ausentes"),
    )


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before a backfill: declared column count, records, publication bounds and null dates."""
    snap = catalog.latest_snapshot(read_table(spark, tables_dir, METADATA))
    ncols = catalog.column_catalog(snap).agg(
        F.coalesce(F.max("n_columnas"), F.lit(0)).cast("bigint").alias("n_columnas")
    )
    t = time_text(PUBLISHED)
    recs = _records(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_registros"),
        F.min(t).alias("fecha_min"),
        F.max(t).alias("fecha_max"),
        F.count_if(t.isNull()).alias("n_fechas_nulas"),
    )
    one = F.lit(1)
    return (
        ncols.withColumn("_one", one)
        .join(recs.withColumn("_one", one), "_one")
        .select("n_columnas", "n_registros", "fecha_min", "fecha_max", "n_fechas_nulas")
    )


QUARTER_LABEL = r"^(\d{4})_Q([1-4])$"
SEMESTER_LABEL = r"^(\d{4})_S([12])$"

QUARTER_COLUMNS = ["periodo", "anio", "trimestre", "desplazamiento", "posicion"]
SEMESTER_COLUMNS = ["periodo", "anio", "semestre", "desplazamiento", "posicion"]


class BackfillCheckError(RuntimeError):
    """The archived rows differ from the records of the pages read."""


def _backfill(
    spark: SparkSession,
    tables_dir: str,
    label: str,
    part_col: str,
    out_dir: str,
    transform=None,
) -> DataFrame:
    raw = _pages(spark, tables_dir).where(F.col("periodo").rlike(label))
    recs = pages.records(pages.best_responses(raw)).drop("pagina_id")
    recs = recs.withColumns(
        {
            "anio": F.regexp_extract("periodo", label, 1).cast("int"),
            part_col: F.regexp_extract("periodo", label, 2).cast("int"),
        }
    )
    if transform is not None:
        recs = transform(recs)
    archive_path, report_path = os.path.join(out_dir, "archivo"), os.path.join(out_dir, "reporte")
    columns = ["periodo", "anio", part_col, "desplazamiento", "posicion"]
    pages.ingest_report(raw).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    stored = read_if_present(spark, archive_path)
    kept = report.where("estado = 'fallido'").select("periodo")
    if stored is None:
        kept = kept.limit(0)
    else:
        kept = kept.join(stored.select("periodo").distinct(), "periodo", "left_semi")
    # One name per period.
    names = [r.periodo for r in kept.collect()]
    write_partitions(
        recs.where(~F.col("periodo").isin(names)).select(*columns, *SOURCE_FIELDS, GEO_FIELD),
        archive_path,
        ["anio", part_col],
    )
    saved = report.where((F.col("registros") > 0) & ~F.col("periodo").isin(names))
    written = spark.read.parquet(archive_path)
    loaded = written.groupBy("periodo").agg(F.count(F.lit(1)).alias("filas"))
    wrong = saved.join(loaded, "periodo", "left").where("filas is null or filas <> registros").collect()
    if wrong:
        periods = ", ".join(f"{r.periodo}: {r.filas} rows, {r.registros} records" for r in wrong)
        raise BackfillCheckError(f"archived rows differ from the pages' records ({periods})")
    return written.select(*columns, *SOURCE_FIELDS, GEO_FIELD)


def quarterly_backfill(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every record of the quarterly downloads, partitioned by year and quarter, with
    a per-period ingest report. Run again, it replaces the periods that have records; one that fails or
    comes back empty this time is reported, and what is stored of it stays."""
    out = out_dir or job_dir(spark, "trimestral")
    return _backfill(spark, tables_dir, QUARTER_LABEL, "trimestre", out)


def semester_backfill(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the semester downloads partitioned by year and half, with the publication date
    stored as a UTC timestamp."""
    use_utc(spark)
    out = out_dir or job_dir(spark, "semestral")

    def to_utc(recs: DataFrame) -> DataFrame:
        return recs.withColumn(PUBLISHED, utc_time(PUBLISHED))

    return _backfill(spark, tables_dir, SEMESTER_LABEL, "semestre", out, to_utc)


def archive_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows, refresh rows and page records appended by column name; missing columns
    are null and exact repeats are kept."""
    stored = archive(spark, tables_dir)
    fetched = read_table(spark, tables_dir, FETCHED)
    recs = _records(spark, tables_dir).drop("pagina_id")
    a = stored.withColumn("fuente", F.lit("archivo")).withColumn("id", F.col("registro_id"))
    b = fetched.withColumn("fuente", F.lit("nuevo")).withColumn("id", F.col("registro_id"))
    c = recs.withColumn("fuente", F.lit("pagina")).withColumn("id", F.lit(None).cast("bigint"))
    return a.unionByName(b, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
