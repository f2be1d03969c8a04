"""Dataset metadata snapshots -> the declared column catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

COLUMN = StructType(
    [
        StructField("name", StringType()),
        StructField("fieldName", StringType()),
        StructField("dataTypeName", StringType()),
    ]
)
METADATA = StructType([StructField("columns", ArrayType(COLUMN))])


def column_catalog(snapshots: DataFrame) -> DataFrame:
    """One row per declared column of each snapshot: 1-based list position, name, API field
    name and type, and the snapshot's column count."""
    parsed = snapshots.select("captura_id", F.from_json("cuerpo", METADATA)["columns"].alias("c"))
    return parsed.select(
        "captura_id",
        F.size("c").cast("int").alias("n_columnas"),
        F.posexplode("c").alias("pos", "col"),
    ).select(
        "captura_id",
        (F.col("pos") + 1).cast("int").alias("posicion"),
        F.col("col.name").alias("nombre"),
        F.col("col.fieldName").alias("campo"),
        F.col("col.dataTypeName").alias("tipo"),
        "n_columnas",
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The snapshot taken last (ties to the larger capture id)."""
    return snapshots.orderBy(F.col("consultado_en").desc(), F.col("captura_id").desc()).limit(1)
