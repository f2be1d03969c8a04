"""Reading arrivals from a landing folder as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, schema: StructType, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """New Parquet files of ``landing``; a micro-batch takes all that have arrived, or at most
    ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
