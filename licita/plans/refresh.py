"""Daily refresh of the archive and the jobs built on it.

The archive is Parquet partitioned by year and quarter of the parsed publication time (rows
whose date does not parse sit in a null partition). A refresh takes the latest stored
publication day, fetches from midnight of that day plus one minus ``lookback_days`` up to the end
of ``as_of``, and appends each fetched row that repeats no stored row (and no earlier fetched
row) on all source fields. Only rows of the window's partitions can repeat a fetched row, so only
those partitions are read for the comparison, and only the partitions the new rows fall in are
written.
"""

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.functions.rows import row_digest
from licita.functions.timeparse import text_on_or_after, text_on_or_before, time_text
from licita.operators.joins import small_side
from licita.operators.latest import newest_first, non_null_keys, with_version
from licita.operators.upsert import create_keyed_table, read_if_present, upsert
from licita.plans.common import FETCHED, archive, latest_awards
from licita.plans.profile import counts_per_day
from licita.plans.star import build_star
from licita.schema import AWARD_KEY, PUBLISHED, SOURCE_FIELDS, STAR_CUTOFF
from licita.session import job_dir
from licita.sources.archive import append_partitions, read_archive, write_partitions
from licita.sources.tables import read_table

AS_OF = "2026-08-12"
PARTITIONS = ["anio", "trimestre"]


def _end_of_day(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=23, minutes=59, seconds=59)


def _quarters_back(day: dt.datetime, n: int) -> list[tuple[int, int]]:
    """The quarter holding ``day`` and the ``n - 1`` before it, newest first."""
    year, quarter = day.year, (day.month - 1) // 3 + 1
    out = []
    for _ in range(n):
        out.append((year, quarter))
        year, quarter = (year, quarter - 1) if quarter > 1 else (year - 1, 4)
    return out


def stored_max(
    df: DataFrame, as_of: str | None = None, probes: int = 4
) -> dt.datetime | None:
    """Latest parsed publication time of ``df`` not after the end of ``as_of`` (a scalar).

    On an archive partitioned by the publication year and quarter (as this module writes it),
    that time lies in the newest quarter at or before ``as_of`` that holds any. Up to ``probes``
    quarters are read newest first, each pruned to its own partition, so a daily refresh reads
    the dates of about one quarter rather than of the whole archive; after that the older
    partitions are read together.
    """
    t = time_text(PUBLISHED)
    rows = df.select(*[c for c in PARTITIONS if c in df.columns], t.alias("t")).where(
        F.col("t").isNotNull()
    )
    if as_of is None:
        return rows.agg(F.max("t")).first()[0]
    end = _end_of_day(as_of)
    rows = rows.where(F.col("t") <= F.lit(end).cast("timestamp_ntz"))
    if all(c in df.columns for c in PARTITIONS):
        quarters = _quarters_back(end, probes)
        for year, quarter in quarters:
            one = rows.where((F.col("anio") == year) & (F.col("trimestre") == quarter))
            found = one.agg(F.max("t")).first()[0]
            if found is not None:
                return found
        year, quarter = quarters[-1]
        rows = rows.where(
            (F.col("anio") < year) | ((F.col("anio") == year) & (F.col("trimestre") < quarter))
        )
    return rows.agg(F.max("t")).first()[0]


def window_start(latest: dt.datetime | None, lookback_days: int) -> dt.datetime | None:
    if latest is None:
        return None
    day = dt.datetime(latest.year, latest.month, latest.day)
    return day + dt.timedelta(days=1 - lookback_days)


def refresh_window_of(df: DataFrame, as_of: str = AS_OF, lookbacks=(0, 1)) -> DataFrame:
    """One row per lookback: the range the next refresh fetches."""
    t = time_text(PUBLISHED)
    end = F.lit(_end_of_day(as_of)).cast("timestamp_ntz")
    top = df.select(t.alias("t")).where(F.col("t") <= end).agg(F.max("t").alias("m"))
    lb = F.explode(F.array(*[F.lit(int(x)) for x in lookbacks])).alias("lookback_days")
    return top.select(lb, "m").select(
        "lookback_days",
        F.date_add(F.to_date("m"), 1 - F.col("lookback_days"))
        .cast("timestamp_ntz")
        .alias("inicio"),
        end.alias("fin"),
    )


def refresh_window(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The range the next daily refresh must fetch, for lookbacks of 0 and 1 days."""
    return refresh_window_of(archive(spark, tables_dir), as_of)


def with_partition(df: DataFrame) -> DataFrame:
    t = time_text(PUBLISHED)
    return df.withColumns({"anio": F.year(t), "trimestre": F.quarter(t)})


def from_partition(start: dt.datetime) -> F.Column:
    """Partition predicate: quarters from the one holding ``start`` onwards."""
    q = (start.month - 1) // 3 + 1
    return (F.col("anio") > start.year) | (
        (F.col("anio") == start.year) & (F.col("trimestre") >= q)
    )


def write_archive(rows: DataFrame, path: str, origin: str = "archivo") -> None:
    """Write records as a new partitioned archive, tagging them with their ``origen``."""
    write_partitions(with_partition(rows).withColumn("origen", F.lit(origin)), path, PARTITIONS)


def rows_to_load(
    stored: DataFrame,
    fetched: DataFrame,
    start: dt.datetime | None,
    end: dt.datetime,
) -> DataFrame:
    """Fetched rows in ``[start, end]`` that repeat no stored row and no earlier fetched row
    (by load id) on all source fields, nulls equal.

    Rows are compared by their digest: the stored side contributes one 32-byte value per row of
    the window's partitions to the anti-join, not its fields.
    """
    t = time_text(PUBLISHED)
    in_window = text_on_or_before(PUBLISHED, end) & (t <= F.lit(end).cast("timestamp_ntz"))
    if start is not None:
        in_window = (
            in_window
            & text_on_or_after(PUBLISHED, start)
            & (t >= F.lit(start).cast("timestamp_ntz"))
        )
    candidates = fetched.where(in_window).withColumn("_fila", row_digest(SOURCE_FIELDS))
    first = Window.partitionBy("_fila").orderBy(F.col("registro_id").asc())
    candidates = (
        candidates.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
    )
    nearby = stored
    if start is not None and "anio" in stored.columns:
        nearby = stored.where(from_partition(start))
    if start is not None:
        nearby = nearby.where(
            text_on_or_after(PUBLISHED, start) & (t >= F.lit(start).cast("timestamp_ntz"))
        )
    nearby = nearby.select(row_digest(SOURCE_FIELDS).alias("_fila"))
    return candidates.join(nearby, "_fila", "left_anti").drop("_fila")


def refresh_archive(
    spark: SparkSession,
    path: str,
    fetched: DataFrame,
    as_of: str = AS_OF,
    lookback_days: int = 1,
) -> DataFrame:
    """Refresh the partitioned archive at ``path`` with ``fetched`` rows; returns the archive.

    An empty or missing archive is backfilled with every fetched row up to ``as_of``.
    """
    stored = read_if_present(spark, path)
    end = _end_of_day(as_of)
    if stored is None:
        latest = None
        template = fetched.limit(0)
    else:
        latest = stored_max(stored, as_of)
        stored = read_archive(spark, path)
        template = stored
    start = window_start(latest, lookback_days)
    new = rows_to_load(template, fetched, start, end)
    append_partitions(with_partition(new).withColumn("origen", F.lit("nuevo")), path, PARTITIONS)
    return read_archive(spark, path)


def refreshed_archive(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: str = AS_OF, lookback_days: int = 1
) -> DataFrame:
    """Refresh the partitioned archive under ``out_dir`` with the fetched rows of ``tables_dir``.

    The archive is seeded from the text archive only when ``out_dir`` holds none yet; a later
    run into the same folder reads the stored archive and appends just the window's new rows,
    so a daily run never rewrites the archive.
    """
    path = os.path.join(out_dir, "archivo")
    if read_if_present(spark, path) is None:
        write_archive(archive(spark, tables_dir), path)
    fetched = read_table(spark, tables_dir, FETCHED)
    return refresh_archive(spark, path, fetched, as_of, lookback_days)


def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = AS_OF,
    lookback_days: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the archive with the day's fetched rows, refetching the last stored day, and
    return every archived and loaded row with its ``origen``."""
    out = out_dir or job_dir(spark, "actualizacion")
    refreshed = refreshed_archive(spark, tables_dir, out, as_of, lookback_days)
    return refreshed.drop(*PARTITIONS)


def refresh_recent_days(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """After the daily refresh, row counts of the two latest publication days with data."""
    refreshed = daily_refresh(spark, tables_dir, as_of, 1, out_dir)
    return counts_per_day(refreshed).orderBy(F.col("dia").desc()).limit(2)


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched rows for days the archive already held: exact repeats of a stored row, revisions
    of a stored process, or late rows, with their delay in days."""
    stored = archive(spark, tables_dir)
    top = stored_max(stored)
    fetched = read_table(spark, tables_dir, FETCHED)
    t = time_text(PUBLISHED)
    if top is None:
        return fetched.limit(0).select(
            "registro_id",
            "id_del_proceso",
            F.lit(None).cast("date").alias("dia"),
            F.lit(None).cast("int").alias("retraso_dias"),
            F.lit(None).cast("string").alias("tipo"),
        )
    late = fetched.where(t <= F.lit(top).cast("timestamp_ntz")).withColumn("dia", F.to_date(t))
    probe = late.select("registro_id", row_digest(SOURCE_FIELDS).alias("_fila"))
    full = stored.select(row_digest(SOURCE_FIELDS).alias("_fila"))
    repeated = (
        probe.join(full, "_fila", "left_semi").select(F.col("registro_id").alias("_rep"))
    )
    ids = stored.select(F.col("id_del_proceso").alias("_sid")).where("_sid is not null").distinct()
    probe_ids = late.select("registro_id", "id_del_proceso")
    revised = (
        ids.join(probe_ids, ids["_sid"] == probe_ids["id_del_proceso"])
        .select(F.col("registro_id").alias("_rev"))
        .distinct()
    )
    flagged = late.join(repeated, late["registro_id"] == repeated["_rep"], "left").join(
        revised, late["registro_id"] == revised["_rev"], "left"
    )
    tipo = (
        F.when(F.col("_rep").isNotNull(), "repetida")
        .when(F.col("_rev").isNotNull(), "revision")
        .otherwise("tardia")
    )
    return flagged.select(
        "registro_id",
        "id_del_proceso",
        "dia",
        F.datediff(F.to_date("cargado_en"), F.col("dia")).cast("int").alias("retraso_dias"),
        tipo.alias("tipo"),
    )


def current_awards_upsert(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, buckets: int = 64
) -> DataFrame:
    """Merge the fetched rows into the stored table of latest award versions (no cutoff):
    a key's row is replaced by a newer version, or an equal one with a larger load id, and new
    keys are inserted.

    The table is created from the text archive only when ``out_dir`` holds none yet; a later
    run into the same folder merges into the stored table, rewriting only the buckets the
    arriving keys fall in.
    """
    path = os.path.join(out_dir or job_dir(spark, "vigentes"), "vigentes")
    order = newest_first("version", "registro_id")
    if read_if_present(spark, path) is None:
        current = with_version(archive(spark, tables_dir)).withColumn("origen", F.lit("archivo"))
        create_keyed_table(current, path, AWARD_KEY, order, buckets)
    arriving = with_version(read_table(spark, tables_dir, FETCHED)).withColumn(
        "origen", F.lit("nuevo")
    )
    stored = upsert(spark, path, non_null_keys(arriving, AWARD_KEY), AWARD_KEY, order, buckets)
    return stored.select(*AWARD_KEY, "registro_id", "origen", "version", *[
        c for c in stored.columns if c not in (*AWARD_KEY, "registro_id", "origen", "version")
    ]).drop("cubeta")


def awarded_per_quarter(star: dict[str, DataFrame]) -> DataFrame:
    """Awards and awarded value per publication quarter, read from the built star."""
    fact = star["fact"]
    days = small_side(star["D_tiempo"].select("tiempo_id", "anio", "trimestre"))
    return (
        fact.join(days, "tiempo_id")
        .groupBy("anio", "trimestre")
        .agg(
            F.count(F.lit(1)).alias("adjudicaciones"),
            F.sum("valor_total_adjudicacion").cast("decimal(38,2)").alias("valor"),
        )
    )


def star_after_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = AS_OF,
    cutoff: str = STAR_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the archive with the fetched rows, rebuild and write the star over it, and
    return awards and awarded value per publication quarter."""
    out = out_dir or job_dir(spark, "estrella-actualizada")
    refreshed = refreshed_archive(spark, tables_dir, out, as_of, 1).drop(*PARTITIONS, "origen")
    star = build_star(latest_awards(refreshed, cutoff), os.path.join(out, "estrella"))
    return awarded_per_quarter(star)


__all__ = [
    "current_awards_upsert",
    "daily_refresh",
    "late_rows_report",
    "refresh_archive",
    "refresh_recent_days",
    "refresh_window",
    "star_after_refresh",
]
