"""The dictionary of variables: what the dataset declares of each field, and what the archive holds in it."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.functions.timeparse import time_text
from licita.plans.common import METADATA, archive
from licita.schema import LOAD_FIELDS
from licita.session import job_dir
from licita.sources.catalog import latest_snapshot
from licita.sources.tables import read_table

DECLARED = "struct<columns: array<struct<name: string, fieldName: string, dataTypeName: string, description: string>>>"
NUMBER = r"^-?\d+(\.\d+)?\z"


def declared_fields(snapshots: DataFrame) -> DataFrame:
    """``campo, nombre, tipo, descripcion`` by the latest snapshot; of a repeated field the first entry."""
    entries = latest_snapshot(snapshots).select(F.posexplode(F.from_json("cuerpo", DECLARED)["columns"]))
    first = entries.where("col.fieldName is not null").groupBy(F.col("col.fieldName").alias("campo")).agg(
        F.min_by("col", "pos").alias("c")
    )
    return first.select(
        "campo", F.col("c.name").alias("nombre"), F.col("c.dataTypeName").alias("tipo"),
        F.col("c.description").alias("descripcion"),
    )


def field_contents(rows: DataFrame) -> DataFrame:
    """Per text column: filled values, distinct texts, the most frequent one (ties to the smallest) and how
    many values are no time and no number. Values are counted per distinct text first, so that all columns
    take one pass."""
    fields = [c for c in rows.columns if c not in LOAD_FIELDS]
    counts = rows.unpivot([], fields, "campo", "valor").groupBy("campo", "valor").agg(F.count(F.lit(1)).alias("n"))
    held, n = F.col("valor").isNotNull(), F.col("n")
    found = counts.groupBy("campo").agg(
        F.sum(F.when(F.col("valor").rlike(r"\S"), n)).alias("llenos"),
        F.count("valor").alias("distintos"),
        F.min(F.when(held, F.struct((-n).alias("n"), "valor")))["valor"].alias("frecuente"),
        F.sum(F.when(held & time_text("valor").isNull(), n)).alias("no_fecha"),
        F.sum(F.when(held & ~F.col("valor").rlike(NUMBER), n)).alias("no_numero"),
    )
    known = rows.sparkSession.createDataFrame([(f,) for f in fields], "campo string")
    zero = ["llenos", "distintos", "no_fecha", "no_numero"]
    return known.join(found, "campo", "left").select(
        "campo", "frecuente", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in zero]
    )


def data_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per declared or archived field: its declared name, type and description beside its contents
    in the archive, and how many values don't fit the declared type. Returns the table as written."""
    declared = declared_fields(read_table(spark, tables_dir, METADATA))
    both = declared.join(field_contents(archive(spark, tables_dir)), "campo", "full")
    held = F.col("llenos").isNotNull()
    misfits = (
        F.when(F.col("tipo") == "calendar_date", F.col("no_fecha"))
        .when(F.col("tipo") == "number", F.col("no_numero"))
        .when(held & (F.col("tipo") == "text"), F.lit(0))
        .cast("bigint")
    )
    path = os.path.join(out_dir or job_dir(spark, "diccionario"), "diccionario")
    both.select(
        "campo", "nombre", "tipo", "descripcion", "llenos", "distintos", "frecuente", misfits.alias("invalidos")
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
