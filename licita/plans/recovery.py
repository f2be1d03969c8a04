"""Recovering an unstable download: keep whole answers, set damaged ones aside, list what to ask again.

Bodies are judged where they are read. Requests are then compared by ids, attempts and counts alone, so
no body is shuffled.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.operators.joins import small_side
from licita.schema import SOURCE_FIELDS
from licita.session import job_dir
from licita.sources.archive import write_partitions
from licita.sources.pages import RECORD_ARRAY, is_record_array
from licita.sources.tables import read_table

RESPONSES = "respuestas_descarga"


def judged(responses: DataFrame) -> DataFrame:
    """Each response without its body: ``legible``, whether it brought one complete array of records,
    their number, and ``danada``, whether it came with status 200 and without one."""
    ok = F.coalesce(F.col("estado_http") == 200, F.lit(False))
    whole = ok & is_record_array("cuerpo")
    return responses.select(
        "peticion_id", "respuesta_id", "intento", whole.alias("legible"), (ok & ~whole).alias("danada"),
        F.when(whole, F.json_array_length("cuerpo")).alias("n"),
    )


def request_status(responses: DataFrame) -> DataFrame:
    """One row per request: 'leida' with the response whose records count (the last attempt that brought
    a whole body, then the smallest id) and their number, else 'danada' or 'fallida'."""
    key = F.struct("intento", (-F.col("respuesta_id")).alias("orden"), "n")
    requests = responses.groupBy("peticion_id").agg(
        F.max(F.when(F.col("legible"), key)).alias("mejor"), F.count_if("danada").alias("danadas")
    )
    state = F.when(F.col("mejor").isNotNull(), "leida").when(F.col("danadas") > 0, "danada").otherwise("fallida")
    return requests.select(
        "peticion_id",
        state.alias("estado"),
        (-F.col("mejor.orden")).alias("respuesta_id"),
        F.coalesce("mejor.n", F.lit(0)).cast("bigint").alias("registros"),
        "danadas",
    )


def recover(responses: DataFrame, out_dir: str) -> DataFrame:
    """Write the status of every request, the records of those read (partitioned by period), the damaged
    bodies and the requests to send again under ``out_dir``; returns the status table.

    Run again with more responses, it replaces the periods that they belong to.
    """
    spark = responses.sparkSession
    paths = {name: os.path.join(out_dir, name) for name in ("respuestas", "estado", "cuarentena", "reenviar")}
    judged(responses).write.mode("overwrite").parquet(paths["respuestas"])
    seen = spark.read.parquet(paths["respuestas"])
    request_status(seen).write.mode("overwrite").parquet(paths["estado"])
    status = spark.read.parquet(paths["estado"])

    chosen = small_side(status.where("registros > 0").select("respuesta_id"))
    records = responses.join(chosen, "respuesta_id", "left_semi").select(
        "periodo", "desplazamiento", F.posexplode(F.from_json("cuerpo", RECORD_ARRAY)).alias("posicion", "r")
    )
    write_partitions(
        records.select("periodo", "desplazamiento", "posicion", *[F.col("r")[f].alias(f) for f in SOURCE_FIELDS]),
        os.path.join(out_dir, "archivo"),
        ["periodo"],
    )
    damaged = small_side(seen.where("danada").select("respuesta_id"))
    responses.join(damaged, "respuesta_id", "left_semi").write.mode("overwrite").parquet(paths["cuarentena"])
    again = small_side(status.where("estado <> 'leida'").select("peticion_id", "estado"))
    responses.select("peticion_id", "periodo", "desplazamiento").distinct().join(again, "peticion_id").write.mode(
        "overwrite"
    ).parquet(paths["reenviar"])
    return status


def damaged_download_recovery(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load what an unstable download did deliver and list the requests to send again."""
    return recover(read_table(spark, tables_dir, RESPONSES), out_dir or job_dir(spark, "recuperacion"))
