"""Repair of a small archive whose source was corrected; all rows are made up."""

from pyspark.sql import functions as F

from licita.plans.refresh import write_archive
from licita.plans.repair import repair_archive, repaired_paths
from licita.schema import SOURCE_FIELDS

ARCHIVED = [
    (1, "P1", "2024-01-05"), (2, "P2", "2024-01-05"), (2, "P2", "2024-01-05"), (3, "P3", "2024-02-01T10:00:00"),
    (4, "P4", "2025-07-01"), (5, "P5", "junk"), (6, "P6", None), (7, "P7", "2023-12-31"),
]
# One repeat more, a changed row, a day gone with its whole quarter, and a new day.
SERVED = [
    (1, "P1", "2024-01-05"), *[(i, "P2", "2024-01-05") for i in (2, 8, 9)], (10, "P3b", "2024-02-01T10:00:00"),
    (7, "P7", "2023-12-31"), (11, "P8", "2026-01-01"), (12, "P9", None),
]


def rows(spark, found):
    table = spark.createDataFrame(found, "registro_id bigint, id_del_proceso string, fecha_de_publicacion_del string")
    return table.select("*", *[F.lit(None).cast("string").alias(c) for c in SOURCE_FIELDS if c not in table.columns])


def test_differing_days_are_replaced_once(spark, scratch):
    archive, report = repaired_paths(scratch)
    write_archive(rows(spark, ARCHIVED), archive)
    served = rows(spark, SERVED).withColumn("origen", F.lit("fuente"))
    found = {str(r.dia): tuple(r)[1:] for r in repair_archive(archive, served, report).collect()}
    assert found == {
        "2023-12-31": (1, 1, 0, 0), "2024-01-05": (3, 4, 1, 0), "2024-02-01": (1, 1, 1, 1),
        "2025-07-01": (1, 0, 0, 1), "2026-01-01": (0, 1, 1, 0),
    }
    held = sorted(r.id_del_proceso for r in spark.read.parquet(archive).collect())
    assert held == sorted(["P1", "P2", "P2", "P2", "P3b", "P5", "P6", "P7", "P8"])
    again = repair_archive(archive, served, report)
    assert again.where("faltan > 0 or sobran > 0").isEmpty()
    assert sorted(r.id_del_proceso for r in spark.read.parquet(archive).collect()) == held
