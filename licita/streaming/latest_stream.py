"""Latest version per award, kept while refresh rows stream in.

The state of each (process, award) key is its best (version, load id) so far, a null version counting as
the oldest. Every micro-batch emits the keys that it touched, and a sink merges them into a bucketed
table. The merge keeps the better row, so a replayed batch changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from licita.functions.timeparse import version_time
from licita.operators.latest import newest_first, non_null_keys
from licita.operators.upsert import upsert
from licita.schema import AWARD_KEY, LAST_PUBLISHED, PUBLISHED
from licita.streaming.landing import file_stream


def start_latest_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    buckets: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the latest version per award of rows landing in ``landing`` in the
    bucketed table at ``table`` (created by the first batch)."""
    rows = non_null_keys(file_stream(spark, schema, landing, files_per_batch), AWARD_KEY)
    version = version_time(LAST_PUBLISHED, PUBLISHED).alias("version")
    best = rows.groupBy(*AWARD_KEY).agg(F.max(F.struct(version, "registro_id")).alias("mejor"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = batch.select(*AWARD_KEY, "mejor.registro_id", "mejor.version")
        upsert(spark, table, found, AWARD_KEY, newest_first("version", "registro_id"), buckets)

    writer = best.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_latest_stream(spark: SparkSession, *args, **kwargs) -> None:
    query = start_latest_stream(spark, *args, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
