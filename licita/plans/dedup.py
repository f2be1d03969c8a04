"""Latest-version dedup at process and at award grain, and the audits around it.

``R`` below is the archive since the cutoff: rows whose parsed publication time is on or after
it. The process dedup keeps one row per ``id_del_proceso``, the award dedup one per
``(id_del_proceso, id_adjudicacion)``; both keep the greatest version, ties to the larger load
row id, and drop rows with a null key part.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.functions.numbers import money
from licita.operators.audit import (
    differing_columns,
    duplicate_keys,
    removal_flags,
    rows_with_repeated_key,
)
from licita.operators.history import with_changes
from licita.operators.joins import null_safe_on, small_side
from licita.operators.latest import latest_per_key, newest_first, non_null_keys, with_version
from licita.operators.numbering import number_rows
from licita.plans.common import archive, latest_awards, recent_versions
from licita.plans.star import repeated_rows
from licita.schema import AWARD_KEY, PROCESS_KEY, SOURCE_FIELDS, STAR_CUTOFF

GRAINS = {"proceso": PROCESS_KEY, "adjudicacion": AWARD_KEY}


def _recent(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    return recent_versions(archive(spark, tables_dir), cutoff)


def latest_per_process(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """Newest version of each process since the cutoff, all columns plus ``version``."""
    r = _recent(spark, tables_dir, cutoff)
    return latest_per_key(r, PROCESS_KEY).drop("publicado")


def latest_per_award(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """Newest version of each (process, award) pair since the cutoff: the star's input."""
    r = _recent(spark, tables_dir, cutoff)
    return latest_per_key(r, AWARD_KEY).drop("publicado")


def duplicate_keys_process(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """Process ids (null one of them) on two or more rows since the cutoff, with counts."""
    return duplicate_keys(_recent(spark, tables_dir, cutoff), PROCESS_KEY)


def duplicate_keys_award(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """(process, award) pairs on two or more rows since the cutoff, with counts."""
    return duplicate_keys(_recent(spark, tables_dir, cutoff), AWARD_KEY)


def duplicate_rows(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """Every row since the cutoff whose process id occurs on two or more rows."""
    r = _recent(spark, tables_dir, cutoff)
    return rows_with_repeated_key(r, PROCESS_KEY).drop("publicado", "version")


def _compared_fields(keys) -> list[str]:
    return [c for c in SOURCE_FIELDS if c not in keys]


def differing_columns_process(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """For each repeated process id: the source fields whose versions disagree."""
    r = _recent(spark, tables_dir, cutoff)
    return differing_columns(r, PROCESS_KEY, _compared_fields(PROCESS_KEY))


def differing_columns_award(
    spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF
) -> DataFrame:
    """For each repeated (process, award) pair: the other source fields that disagree."""
    r = _recent(spark, tables_dir, cutoff)
    return differing_columns(r, AWARD_KEY, _compared_fields(AWARD_KEY))


def _flagged(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    return removal_flags(_recent(spark, tables_dir, cutoff), GRAINS)


def _grain_figures(recent: DataFrame) -> DataFrame:
    """One row with what both dedups keep and remove, from one pass over the rows.

    Per pair, then per process, only counts and the newest version are kept. The newest row of a process
    is also the newest of its pair, so both dedups keep it unless it has no award id.
    """
    newest = F.max(F.struct("version", "registro_id")).alias("newest")
    pairs = recent.groupBy(*AWARD_KEY).agg(F.count(F.lit(1)).alias("n"), newest)
    awarded = F.col("id_adjudicacion").isNotNull()
    processes = pairs.groupBy(*PROCESS_KEY).agg(
        F.sum("n").alias("n"),
        F.count_if(F.col("n") > 1).alias("repeated_pairs"),
        F.count_if(awarded).alias("pairs"),
        F.max(F.struct("newest", awarded.alias("awarded")))["awarded"].alias("newest_awarded"),
    )
    known = F.col("id_del_proceso").isNotNull()
    figures = processes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("antes"),
        F.count_if(known).alias("despues_proceso"),
        F.coalesce(F.sum(F.when(known, F.col("pairs"))), F.lit(0)).alias("despues_adjudicacion"),
        F.count_if(known & F.col("newest_awarded")).alias("kept_by_both"),
        F.count_if(F.col("n") > 1).alias("claves_proceso"),
        F.coalesce(F.sum("repeated_pairs"), F.lit(0)).alias("claves_adjudicacion"),
        F.coalesce(F.sum(F.when(known & (F.col("pairs") > 1), F.col("pairs"))), F.lit(0)).alias("hecho_proceso"),
        F.lit(0).cast("bigint").alias("hecho_adjudicacion"),
    )
    both = F.col("kept_by_both")
    return figures.withColumns(
        {
            "solo_proceso": F.col("despues_adjudicacion") - both,
            "solo_adjudicacion": F.col("despues_proceso") - both,
            "ambas": F.col("antes") - F.col("despues_proceso") - F.col("despues_adjudicacion") + both,
        }
    )


def dedup_summary(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """Rows before, after and removed by the dedup at process and at award grain."""
    counts = _grain_figures(_recent(spark, tables_dir, cutoff))
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(g).alias("grano"),
                    F.col("antes").alias("antes"),
                    F.col(f"despues_{g}").alias("despues"),
                )
                for g in GRAINS
            ]
        )
    )
    return counts.select(rows).withColumn("eliminadas", F.col("antes") - F.col("despues"))


def compare_dedup_grains(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """Rows removed by the process dedup only, by the award dedup only, and by both."""
    c = _grain_figures(_recent(spark, tables_dir, cutoff))
    return c.select(
        (F.col("antes") - F.col("despues_proceso")).alias("eliminadas_a"),
        (F.col("antes") - F.col("despues_adjudicacion")).alias("eliminadas_b"),
        F.col("solo_proceso").alias("solo_a"),
        F.col("solo_adjudicacion").alias("solo_b"),
        "ambas",
    )


def removed_rows_by_grain(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """Every row removed by either dedup, tagged with which removed it."""
    f = _flagged(spark, tables_dir, cutoff)
    kp, ka = F.col("kept_proceso"), F.col("kept_adjudicacion")
    tag = (
        F.when(~kp & ~ka, "ambas")
        .when(~kp, "solo_proceso")
        .otherwise("solo_adjudicacion")
    )
    return f.where(~kp | ~ka).select(
        "registro_id", *AWARD_KEY, tag.alias("eliminada_por")
    )


def missing_keys(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """Process ids present before the process dedup and absent after it, null matching null."""
    r = _recent(spark, tables_dir, cutoff)
    before = r.select(*PROCESS_KEY).distinct()
    kept = latest_per_key(r, PROCESS_KEY).select(
        *[F.col(k).alias(f"_kept_{k}") for k in PROCESS_KEY]
    )
    cond = null_safe_on(before, kept, [(k, f"_kept_{k}") for k in PROCESS_KEY])
    return before.join(kept, cond, "left_anti")


def fact_uniqueness_check(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """Fact rows sharing a key: at process grain (expected) and at award grain (always 0)."""
    fact = latest_awards(archive(spark, tables_dir), cutoff).select(*AWARD_KEY)
    out = None
    for grain, keys in GRAINS.items():
        part = repeated_rows(fact, keys).select(
            F.lit(grain).alias("grano"), F.col("valor").alias("filas_repetidas")
        )
        out = part if out is None else out.unionByName(part)
    return out


def most_versioned_process(df: DataFrame) -> DataFrame:
    """One row: the non-null process id with the most rows, ties to the smallest text."""
    counts = df.where(F.col("id_del_proceso").isNotNull()).groupBy("id_del_proceso").count()
    return counts.orderBy(F.col("count").desc(), F.col("id_del_proceso").asc()).limit(1).select(
        "id_del_proceso"
    )


def versions_of_process(
    spark: SparkSession, tables_dir: str, process_id: str | None = None
) -> DataFrame:
    """All archived versions of one process, any date, numbered 1 = newest (nulls last).

    Without ``process_id`` the process with the most rows is shown. Its versions are numbered
    with a range-partitioned running count, so even a process holding a large share of the
    archive is not numbered in a single task.
    """
    df = with_version(archive(spark, tables_dir))
    if process_id is None:
        wanted = most_versioned_process(df)
    else:
        wanted = spark.createDataFrame([(process_id,)], "id_del_proceso string")
    wanted = wanted.select(F.col("id_del_proceso").alias("_wanted"))
    rows = df.join(F.broadcast(wanted), df["id_del_proceso"] == wanted["_wanted"], "inner").drop(
        "_wanted"
    )
    # Load ids are numbered, not whole rows.
    numbered = number_rows(rows.select("version", "registro_id"), newest_first("version", "registro_id"), "orden")
    places = small_side(numbered.select("registro_id", F.col("orden").cast("int").alias("orden")))
    return rows.join(places, "registro_id").select(*rows.columns, "orden")


def dedup_audit_report(spark: SparkSession, tables_dir: str, cutoff: str = STAR_CUTOFF):
    """The dedup audit figures at both grains as one table of (grano, medida, valor). The fact has one row
    per pair, so its rows share a process but never a pair."""
    figures = _grain_figures(_recent(spark, tables_dir, cutoff))
    rows = [("ambas", m, F.col(m)) for m in ("solo_proceso", "solo_adjudicacion", "ambas")]
    for grain in GRAINS:
        after = F.col(f"despues_{grain}")
        rows += [
            (grain, "filas_antes", F.col("antes")),
            (grain, "filas_despues", after),
            (grain, "filas_eliminadas", F.col("antes") - after),
            (grain, "claves_duplicadas", F.col(f"claves_{grain}")),
            (grain, "filas_con_clave_repetida_en_hecho", F.col(f"hecho_{grain}")),
        ]
    structs = [
        F.struct(F.lit(g).alias("grano"), F.lit(m).alias("medida"), v.cast("bigint").alias("valor"))
        for g, m, v in rows
    ]
    return figures.select(F.inline(F.array(*structs)))


def award_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived version of every award: its place, the fields it changed and how far the awarded
    value moved from the version before."""
    rows = non_null_keys(with_version(archive(spark, tables_dir)), AWARD_KEY)
    fields = [f for f in SOURCE_FIELDS if f not in AWARD_KEY]
    return with_changes(rows, AWARD_KEY, fields, money("valor_total_adjudicacion"))


__all__ = [
    "award_version_history",
    "compare_dedup_grains",
    "dedup_audit_report",
    "dedup_summary",
    "differing_columns_award",
    "differing_columns_process",
    "duplicate_keys_award",
    "duplicate_keys_process",
    "duplicate_rows",
    "fact_uniqueness_check",
    "latest_per_award",
    "latest_per_process",
    "missing_keys",
    "removed_rows_by_grain",
    "versions_of_process",
]
