"""Archive maintenance: the typed archive partitioned by publication quarter, and the trial
batch written and read back before a backfill."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.functions.timeparse import time_text
from licita.operators.joins import small_side
from licita.plans.common import archive
from licita.plans.profile import typed
from licita.schema import PUBLISHED
from licita.session import job_dir
from licita.sources.archive import write_partitions


def typed_by_quarter(df: DataFrame) -> DataFrame:
    """Typed rows with ``anio`` and ``trimestre`` of the parsed publication date."""
    t = typed(df).drop("campos_invalidos", "valido")
    return t.withColumns(
        {"anio": F.year(PUBLISHED), "trimestre": F.quarter(PUBLISHED)}
    )


def repartition_archive(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed archive partitioned by publication year and quarter (replacing only the
    partitions rewritten) and set rows without a valid publication date apart in a quarantine
    table; returns the partitioned archive as written."""
    spark = df.sparkSession
    rows = typed_by_quarter(df)
    path = os.path.join(out_dir, "archivo_tipado")
    write_partitions(rows.where(F.col(PUBLISHED).isNotNull()), path, ["anio", "trimestre"])
    df.where(time_text(PUBLISHED).isNull()).write.mode("overwrite").parquet(
        os.path.join(out_dir, "cuarentena_sin_fecha")
    )
    return spark.read.parquet(path)


def archive_repartition(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the text archive as a typed archive partitioned by year and quarter."""
    return repartition_archive(archive(spark, tables_dir), out_dir or job_dir(spark, "tipado"))


class RoundTripError(RuntimeError):
    """The copy read back differs from the rows written."""


def earliest_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows by parsed publication time (nulls last), then load id, with the
    parsed time as ``fecha_publicacion``. ``n`` bounds the batch, so a top-n chooses its load ids; whole
    rows are then fetched by id."""
    with_t = df.withColumn("fecha_publicacion", time_text(PUBLISHED))
    order = [F.col("fecha_publicacion").asc_nulls_last(), F.col("registro_id").asc()]
    first = with_t.select("fecha_publicacion", "registro_id").orderBy(*order).limit(n)
    return with_t.join(small_side(first.select("registro_id")), "registro_id", "left_semi")


def roundtrip(batch: DataFrame, path: str) -> DataFrame:
    """Write ``batch`` as Parquet, read it back and check rows and schema are unchanged."""
    spark = batch.sparkSession
    staged = os.path.join(path, "origen")
    batch.write.mode("overwrite").parquet(staged)
    kept = spark.read.parquet(staged)
    copy = os.path.join(path, "copia")
    kept.write.mode("overwrite").parquet(copy)
    back = spark.read.parquet(copy)
    if back.schema != kept.schema:
        raise RoundTripError(f"schema changed: {kept.schema.simpleString()} -> "
                             f"{back.schema.simpleString()}")
    if back.exceptAll(kept).limit(1).count() or kept.exceptAll(back).limit(1).count():
        raise RoundTripError("rows changed in the written copy")
    return back


def trial_batch_roundtrip(
    spark: SparkSession, tables_dir: str, n: int = 50_000, out_dir: str | None = None
) -> DataFrame:
    """Take the earliest ``n`` archived rows by publication date, write them as Parquet and
    read them back unchanged."""
    out = out_dir or job_dir(spark, "lote-prueba")
    return roundtrip(earliest_rows(archive(spark, tables_dir), n), out)
