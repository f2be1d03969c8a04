"""Comparing the archive with its source day by day, and replacing the days that differ.

The daily refresh only looks at the latest days. Rows that the source corrects, adds or drops on older days
are found here: rows are compared by digest, so both sides move 32 bytes a row, and only the periods of
the differing days are read and written again.
"""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita.functions.rows import row_digest
from licita.functions.timeparse import time_text
from licita.operators.joins import small_side
from licita.schema import PUBLISHED, SOURCE_FIELDS
from licita.session import materialise
from licita.sources.archive import replace_partitions

PERIODS = ["anio", "trimestre"]


def _day() -> Column:
    return F.to_date(time_text(PUBLISHED)).alias("dia")


def day_differences(archived: DataFrame, served: DataFrame) -> DataFrame:
    """One row per publication day that either side holds: the rows of each, those that the archive lacks
    and those that the source doesn't serve. Repeats count; rows without a date are left out."""
    sides = [
        side.select(_day(), row_digest(SOURCE_FIELDS).alias("fila"), F.lit(a).alias("a"), F.lit(s).alias("s"))
        for side, a, s in ((archived, 1, 0), (served, 0, 1))
    ]
    rows = sides[0].unionByName(sides[1]).where("dia is not null")
    counts = rows.groupBy("dia", "fila").agg(F.sum("a").alias("a"), F.sum("s").alias("s"))
    return counts.groupBy("dia").agg(
        F.sum("a").alias("archivados"),
        F.sum("s").alias("servidos"),
        F.sum(F.greatest(F.col("s") - F.col("a"), F.lit(0))).alias("faltan"),
        F.sum(F.greatest(F.col("a") - F.col("s"), F.lit(0))).alias("sobran"),
    )


def repair_archive(archive_path: str, served: DataFrame, report_path: str) -> DataFrame:
    """Replace the days of the partitioned archive that differ from what the source serves; returns the
    differences found, as stored. Other days and rows without a date stay, and a second run finds none."""
    spark = served.sparkSession
    archived = spark.read.parquet(archive_path)
    day_differences(archived, served).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    wrong = report.where("faltan > 0 or sobran > 0").select("dia")
    # One row per day, and per quarter.
    days = small_side(wrong)
    periods = F.broadcast(wrong.select(F.year("dia").alias("anio"), F.quarter("dia").alias("trimestre")).distinct())
    stored = archived.join(periods, PERIODS, "left_semi")
    kept = stored.withColumn("dia", _day()).join(days, "dia", "left_anti").drop("dia")
    t = time_text(PUBLISHED)
    new = served.withColumns({"dia": _day(), "anio": F.year(t), "trimestre": F.quarter(t)}).join(
        days, "dia", "left_semi"
    )
    merged = materialise(kept.unionByName(new.select(stored.columns)))
    replace_partitions(stored, merged, archive_path, PERIODS)
    return report


def repaired_paths(out_dir: str) -> tuple[str, str]:
    return os.path.join(out_dir, "archivo"), os.path.join(out_dir, "diferencias")
