"""Intermediate tables in the session's shared folder."""

from pyspark.sql import DataFrame

from licita.session import job_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def written(
    df: DataFrame, name: str, compression: str = "snappy", batch_rows: int | None = None
) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read from there.

    Later steps start from the written rows, so a lost executor costs only their rereading, and
    steps that need the same rows twice do not compute them twice. ``batch_rows`` limits the rows
    that Python gets at once meanwhile.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(batch_rows or before))
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)
