"""Profiling and layout jobs over the archive: shapes, date bounds and nulls, counts per day
and period, exact copies, ordered pages, download periods, per-file audit and typed records."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.functions.numbers import money, whole_number
from licita.functions.periods import quarter_label, semester_label
from licita.functions.rows import row_digest
from licita.functions.timeparse import time_text
from licita.operators.joins import small_side
from licita.operators.numbering import number_rows
from licita.operators.ranges import assign_quarter_period, quarter_ranges as make_quarters
from licita.operators.ranges import semester_ranges as make_semesters
from licita.plans.common import ARCHIVE, FETCHED, PAGES, archive
from licita.schema import COUNTER_FIELDS, DATE_FIELDS, MONEY_FIELDS, PUBLISHED, SOURCE_FIELDS
from licita.session import job_dir
from licita.sources.tables import read_table


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (repeats included) and stored columns of each procurement table."""
    out = None
    for name in (ARCHIVE, FETCHED, PAGES):
        df = read_table(spark, tables_dir, name)
        part = df.agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), "filas", F.lit(len(df.columns)).alias("columnas")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _unpivot(df: DataFrame, columns: dict[str, list], label: str) -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``columns`` (label -> exprs)."""
    structs = []
    for name, exprs in columns.items():
        structs.append(F.struct(F.lit(name).alias(label), *exprs))
    return df.select(F.inline(F.array(*structs)))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest parsed value of each archived date column."""
    df = archive(spark, tables_dir).select(*[time_text(c).alias(c) for c in DATE_FIELDS])
    agg = df.agg(
        *[F.min(c).alias(f"min_{c}") for c in DATE_FIELDS],
        *[F.max(c).alias(f"max_{c}") for c in DATE_FIELDS],
    )
    return _unpivot(
        agg,
        {
            c: [F.col(f"min_{c}").alias("minimo"), F.col(f"max_{c}").alias("maximo")]
            for c in DATE_FIELDS
        },
        "columna",
    )


def null_date_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates that are null after parsing, split into missing text and malformed text."""
    df = archive(spark, tables_dir)
    aggs = []
    for c in DATE_FIELDS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"a_{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & time_text(c).isNull()).alias(f"m_{c}"))
    agg = df.agg(*aggs)
    out = _unpivot(
        agg,
        {
            c: [F.col(f"a_{c}").alias("ausentes"), F.col(f"m_{c}").alias("malformadas")]
            for c in DATE_FIELDS
        },
        "columna",
    )
    return out.withColumn("nulas", F.col("ausentes") + F.col("malformadas"))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows per calendar day of publication; unparsed dates left out."""
    return counts_per_day(archive(spark, tables_dir))


def counts_per_day(df: DataFrame) -> DataFrame:
    day = F.to_date(time_text(PUBLISHED))
    return (
        df.select(day.alias("dia"))
        .where(F.col("dia").isNotNull())
        .groupBy("dia")
        .agg(F.count(F.lit(1)).alias("filas"))
    )


def rows_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct publication days per quarter and per semester of publication."""
    t = archive(spark, tables_dir).select(time_text(PUBLISHED).alias("t")).where("t is not null")
    labelled = t.select(
        F.to_date("t").alias("dia"),
        F.inline(
            F.array(
                F.struct(F.lit("trimestre").alias("grano"), quarter_label("t").alias("etiqueta")),
                F.struct(F.lit("semestre").alias("grano"), semester_label("t").alias("etiqueta")),
            )
        ),
    )
    return labelled.groupBy("grano", "etiqueta").agg(
        F.count(F.lit(1)).alias("filas"), F.count_distinct("dia").alias("dias")
    )


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of archived rows equal on every source field (nulls equal), such as a quarter
    downloaded twice: smallest load id, copies, and the archive files holding them.

    Rows are grouped on their digest, so the shuffle carries the digest, load id and file name
    of each row rather than all of its fields.
    """
    df = archive(spark, tables_dir)
    return (
        df.groupBy(row_digest(SOURCE_FIELDS).alias("_fila"))
        .agg(
            F.min("registro_id").alias("primer_registro"),
            F.count(F.lit(1)).alias("copias"),
            F.array_sort(F.collect_set("archivo")).alias("archivos"),
        )
        .where(F.col("copias") > 1)
        .select("primer_registro", "copias", "archivos")
    )


def archive_order(df: DataFrame, position: str = "posicion") -> DataFrame:
    """Number rows by parsed publication time ascending (nulls last), then load id: a unique
    order, numbered without moving the archive through one task."""
    with_t = df.withColumn("_t", time_text(PUBLISHED))
    order = [F.col("_t").asc_nulls_last(), F.col("registro_id").asc()]
    return number_rows(with_t, order, position).drop("_t")


def ordered_page(
    spark: SparkSession, tables_dir: str, offset: int = 100_000, limit: int = 100_000
) -> DataFrame:
    """One slice of the archive in publication order: positions offset+1 .. offset+limit. Only load ids
    and dates are ordered; the slice's rows are then fetched by id."""
    rows = archive(spark, tables_dir)
    numbered = archive_order(rows.select("registro_id", PUBLISHED))
    inside = (F.col("posicion") > offset) & (F.col("posicion") <= offset + limit)
    places = small_side(numbered.where(inside).select("registro_id", "posicion"))
    return rows.join(places, "registro_id").select(*rows.columns, "posicion")


QUARTER_LO = "2015-01-01 00:00:00"
QUARTER_HI = "2026-08-09 23:59:59.999"


def quarter_ranges(
    spark: SparkSession, tables_dir: str, lo: str = QUARTER_LO, hi: str = QUARTER_HI
) -> DataFrame:
    """Three-month download periods anchored at ``lo`` with the archived rows each holds."""
    periods = make_quarters(spark, lo, hi)
    t = archive(spark, tables_dir).select(time_text(PUBLISHED).alias("t"))
    counts = assign_quarter_period(t, "t", periods, lo).groupBy("k").agg(
        F.count(F.lit(1)).alias("registros")
    )
    return (
        periods.join(counts, "k", "left")
        .select(
            "k",
            "inicio",
            "fin",
            "fin_exclusivo",
            "etiqueta",
            F.coalesce(F.col("registros"), F.lit(0)).alias("registros"),
        )
    )


def publication_bounds(df: DataFrame) -> DataFrame:
    t = time_text(PUBLISHED)
    return df.agg(F.min(t).alias("lo"), F.max(t).alias("hi"))


def semester_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar half-years overlapping the archive's publication bounds, clipped at both ends."""
    return make_semesters(publication_bounds(archive(spark, tables_dir)))


def archive_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: rows, source fields empty in every row, unparsed publication dates,
    the publication range, and whether the file is a second download of its quarter."""
    df = archive(spark, tables_dir).withColumn("_t", time_text(PUBLISHED))
    aggs = [
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("_t").isNull()).alias("fechas_nulas"),
        F.min("_t").alias("fecha_min"),
        F.max("_t").alias("fecha_max"),
    ] + [(F.count(c) == 0).cast("int").alias(f"_empty_{c}") for c in SOURCE_FIELDS]
    per_file = df.groupBy("archivo").agg(*aggs)
    empty = sum((F.col(f"_empty_{c}") for c in SOURCE_FIELDS), F.lit(0))
    return per_file.select(
        "archivo",
        "filas",
        empty.cast("int").alias("columnas_vacias"),
        "fechas_nulas",
        "fecha_min",
        "fecha_max",
        F.col("archivo").endswith("_redescarga.parquet").alias("redescarga"),
    )


TYPED_FIELDS = DATE_FIELDS + MONEY_FIELDS + COUNTER_FIELDS


def typed(df: DataFrame) -> DataFrame:
    """Dates as ``timestamp_ntz``, money as ``decimal(24,2)``, counters as ``bigint``; other
    fields unchanged. ``campos_invalidos`` lists fields whose non-null text failed to parse and
    ``valido`` is true when there are none."""
    parsed = {c: time_text(c) for c in DATE_FIELDS}
    parsed.update({c: money(c) for c in MONEY_FIELDS})
    parsed.update({c: whole_number(c) for c in COUNTER_FIELDS})
    failures = F.array_compact(
        F.array(
            *[
                F.when(F.col(c).isNotNull() & expr.isNull(), F.lit(c))
                for c, expr in parsed.items()
            ]
        )
    )
    return (
        df.withColumn("campos_invalidos", failures)
        .withColumns(parsed)
        .withColumn("valido", F.size("campos_invalidos") == 0)
    )


def write_typed(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed table and a quarantine table of invalid rows with their failing fields;
    returns the typed table as written."""
    spark = df.sparkSession
    staged = os.path.join(out_dir, "tipados")
    typed(df).write.mode("overwrite").parquet(staged)
    written = spark.read.parquet(staged)
    written.where(~F.col("valido")).write.mode("overwrite").parquet(
        os.path.join(out_dir, "cuarentena")
    )
    return written.drop("campos_invalidos")


def typed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cast the archived text fields to types once; quarantine rows whose text fails."""
    return write_typed(archive(spark, tables_dir), out_dir or job_dir(spark, "tipados"))
