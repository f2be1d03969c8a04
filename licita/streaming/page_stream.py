"""Raw API responses as a stream: the first successful response of each request is expanded
into record rows, exactly once.

Per request ``(periodo, desplazamiento)`` a keyed state remembers whether a successful response
was already taken; within a micro-batch the earliest 200 response (by receive time, then page
id) is chosen. The records go to a Parquet file sink, whose commit log makes the output
exactly-once across restarts.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from licita.schema import GEO_FIELD, SOURCE_FIELDS
from licita.session import python_workers_import_package
from licita.sources.pages import RECORD_ARRAY, compact_geo
from licita.streaming.landing import file_stream

TAKEN_SCHEMA = "periodo string, desplazamiento long, pagina_id long, cuerpo string"
STATE_SCHEMA = "tomada boolean"


def first_success(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the earliest 200 response of a request the first time one arrives."""
    if state.exists:
        for _ in batches:
            pass
        return
    best = None
    for pdf in batches:
        ok = pdf[pdf["estado_http"] == 200]
        if ok.empty:
            continue
        cand = ok.sort_values(["recibido_en", "pagina_id"]).iloc[0]
        if best is None or (cand["recibido_en"], cand["pagina_id"]) < (
            best["recibido_en"],
            best["pagina_id"],
        ):
            best = cand
    if best is None:
        return
    state.update((True,))
    yield pd.DataFrame(
        {
            "periodo": [key[0]],
            "desplazamiento": [int(key[1])],
            "pagina_id": [int(best["pagina_id"])],
            "cuerpo": [best["cuerpo"]],
        }
    )


def start_page_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start expanding responses landing in ``landing`` into whole records in the archive at ``sink``,
    partitioned by year and period."""
    python_workers_import_package(spark)
    responses = (
        file_stream(spark, schema, landing, files_per_batch)
    )
    taken = responses.select(
        "periodo", "desplazamiento", "pagina_id", "estado_http", "recibido_en", "cuerpo"
    ).groupBy("periodo", "desplazamiento").applyInPandasWithState(
        first_success, TAKEN_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    records = taken.select(
        "periodo",
        "desplazamiento",
        "pagina_id",
        F.posexplode(F.from_json("cuerpo", RECORD_ARRAY)).alias("posicion", "r"),
    ).select(
        "periodo",
        "desplazamiento",
        F.col("posicion").cast("int").alias("posicion"),
        "pagina_id",
        *[F.col("r")[c].alias(c) for c in SOURCE_FIELDS],
        compact_geo(F.col("r")[GEO_FIELD]).alias(GEO_FIELD),
        F.regexp_extract("periodo", r"^\d{4}", 0).cast("int").alias("anio"),
    )
    writer = (
        records.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("anio", "periodo")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_page_stream(spark: SparkSession, *args, **kwargs) -> None:
    query = start_page_stream(spark, *args, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
