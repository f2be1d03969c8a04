"""The daily refresh as a stream of fetched rows.

The refresh window is fixed from the stored archive before the stream starts. Each micro-batch
loads the arrivals inside the window that repeat no archived or already-loaded row, and appends
them to their period partitions. A batch replayed after a failure finds its rows already
archived and loads nothing, so the sink is idempotent.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from licita.plans.refresh import (
    AS_OF,
    PARTITIONS,
    _end_of_day,
    rows_to_load,
    stored_max,
    window_start,
    with_partition,
)
from licita.operators.upsert import read_if_present
from licita.sources.archive import append_partitions
from licita.streaming.landing import file_stream


def fixed_window(
    spark: SparkSession, archive_path: str, checkpoint: str, as_of: str, lookback_days: int
) -> tuple[dt.datetime | None, dt.datetime]:
    """The refresh window, taken from the archive when the stream first starts and kept next
    to its checkpoint, so a restart uses the same window although the archive has grown."""
    kept = read_if_present(spark, checkpoint.rstrip("/") + "_ventana")
    if kept is not None:
        row = kept.first()
        return row.inicio, row.fin
    start = window_start(stored_max(spark.read.parquet(archive_path), as_of), lookback_days)
    end = _end_of_day(as_of)
    spark.createDataFrame([(start, end)], "inicio timestamp_ntz, fin timestamp_ntz").coalesce(
        1
    ).write.parquet(checkpoint.rstrip("/") + "_ventana")
    return start, end


def start_refresh_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    archive_path: str,
    checkpoint: str,
    as_of: str = AS_OF,
    lookback_days: int = 1,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start refreshing ``archive_path`` from files landing in ``landing``."""
    start, end = fixed_window(spark, archive_path, checkpoint, as_of, lookback_days)

    def load(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.parquet(archive_path)
        new = rows_to_load(stored, batch, start, end)
        append_partitions(
            with_partition(new).withColumn("origen", F.lit("nuevo")), archive_path, PARTITIONS
        )

    arrivals = (
        file_stream(spark, schema, landing, files_per_batch)
    )
    writer = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_refresh_stream(spark: SparkSession, *args, **kwargs) -> None:
    """Process every arrival available now, then stop."""
    query = start_refresh_stream(spark, *args, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
