"""Loading the source's bulk CSV export into the archive.

The export's headers are display names; the dataset's metadata gives the field name of each. Many tasks
read a file together, although its texts may hold line breaks.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.functions.timeparse import time_text
from licita.schema import PUBLISHED
from licita.session import job_dir
from licita.sources.archive import read_archive, write_partitions
from licita.sources.catalog import column_catalog, latest_snapshot
from licita.sources.csv_records import csv_records

ROW_ID = "registro_id"
QUARTERS = ["anio", "trimestre"]


def field_names(snapshots: DataFrame) -> dict[str, str]:
    """The field name behind each display name, by the latest metadata snapshot. Of repeated display
    names the first counts."""
    declared = column_catalog(latest_snapshot(snapshots)).where("nombre is not null and campo is not null")
    # One row per column of the dataset.
    return {r.nombre: r.campo for r in declared.orderBy(F.desc("posicion")).collect()}


def read_export(spark: SparkSession, path: str, names: dict[str, str]) -> DataFrame:
    """The rows of a CSV export as text under their field names; headers that ``names`` lacks stay. Empty
    text loads as null, everything else exactly as exported."""
    written = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    # Only the first record is read for the headers.
    columns = spark.read.options(**written).csv(path, header=True, multiLine=True).columns
    columns[-1] = columns[-1].removesuffix("\r")
    places = [f"c{i}" for i in range(len(columns))]
    parse = written | {"mode": "FAILFAST", "multiLine": "true", "lineSep": "\n"}
    row = F.from_csv("registro", ", ".join(f"{place} string" for place in places), parse)
    rows = csv_records(spark, path, columns).select(row.alias("fila")).select("fila.*")
    return rows.select(
        *[F.nullif(place, F.lit("")).alias(names.get(column, column)) for place, column in zip(places, columns)]
    )


def load_export(
    spark: SparkSession, path: str, snapshots: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Write an export's rows to the archive by year and quarter of publication; returns them as
    written. Loading it again replaces the same quarters."""
    rows = read_export(spark, path, field_names(snapshots))
    t = time_text(PUBLISHED)
    archive = os.path.join(out_dir or job_dir(spark, "exportacion"), "archivo")
    dated = rows.withColumns({ROW_ID: F.col(ROW_ID).cast("bigint"), "anio": F.year(t), "trimestre": F.quarter(t)})
    write_partitions(dated, archive, QUARTERS)
    return read_archive(spark, archive).select(rows.columns)
