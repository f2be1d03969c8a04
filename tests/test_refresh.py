import pytest

from licita.plans import archive as archive_jobs
from licita.plans import refresh, refresh_sql
from tests.compare import assert_same_rows

CASES = {
    "refresh_window": (refresh.refresh_window, refresh_sql.REFRESH_WINDOW_SQL),
    "daily_refresh": (refresh.daily_refresh, refresh_sql.DAILY_REFRESH_SQL),
    "refresh_recent_days": (refresh.refresh_recent_days, refresh_sql.REFRESH_RECENT_DAYS_SQL),
    "star_after_refresh": (refresh.star_after_refresh, refresh_sql.STAR_AFTER_REFRESH_SQL),
    "late_rows_report": (refresh.late_rows_report, refresh_sql.LATE_ROWS_REPORT_SQL),
    "current_awards_upsert": (
        refresh.current_awards_upsert,
        refresh_sql.CURRENT_AWARDS_UPSERT_SQL,
    ),
    "archive_repartition": (
        archive_jobs.archive_repartition,
        refresh_sql.ARCHIVE_REPARTITION_SQL,
    ),
    "trial_batch_roundtrip": (
        archive_jobs.trial_batch_roundtrip,
        refresh_sql.TRIAL_BATCH_ROUNDTRIP_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_refresh_jobs_match_sql(spark, sf_dir, duck, name):
    job, sql = CASES[name]
    got = job(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(sql).fetchdf())


def test_refresh_twice_changes_nothing(spark, sf_dir, scratch):
    from licita.plans.common import FETCHED
    from licita.sources.tables import read_table

    once = refresh.daily_refresh(spark, sf_dir, out_dir=scratch).toPandas()
    fetched = read_table(spark, sf_dir, FETCHED)
    again = refresh.refresh_archive(spark, f"{scratch}/archivo", fetched).toPandas()
    assert_same_rows(again.drop(columns=["anio", "trimestre"]), once)


def test_refresh_without_lookback_misses_late_rows(spark, sf_dir, scratch):
    with_lb = refresh.daily_refresh(spark, sf_dir, lookback_days=1, out_dir=f"{scratch}/a")
    without = refresh.daily_refresh(spark, sf_dir, lookback_days=0, out_dir=f"{scratch}/b")
    assert with_lb.where("origen = 'nuevo'").count() > without.where("origen = 'nuevo'").count()


def test_trial_batch_takes_the_earliest_rows(spark, sf_dir, duck, scratch):
    got = archive_jobs.trial_batch_roundtrip(spark, sf_dir, n=500, out_dir=scratch).toPandas()
    sql = refresh_sql.TRIAL_BATCH_ROUNDTRIP_SQL.replace("LIMIT 50000", "LIMIT 500")
    assert len(got) == 500
    assert_same_rows(got, duck.execute(sql).fetchdf())


def test_refresh_backfills_an_empty_archive(spark, sf_dir, scratch):
    from licita.plans.common import FETCHED
    from licita.sources.tables import read_table

    fetched = read_table(spark, sf_dir, FETCHED)
    out = refresh.refresh_archive(spark, f"{scratch}/vacio", fetched)
    assert out.count() > 0
    assert out.where("origen <> 'nuevo'").count() == 0


@pytest.mark.parametrize(
    "as_of",
    ["2025-05-20", "2025-05-05", "2025-04-02", "2026-12-31", "2024-01-01", "2025-02-10"],
)
def test_stored_max_on_partitions_equals_full_scan(spark, scratch, as_of):
    """The newest stored time up to ``as_of``, read quarter by quarter from a partitioned
    archive, equals the time found by scanning every row; malformed dates are ignored."""
    import os

    times = [
        "2024-11-30T10:00:00",
        "2025-02-10T23:59:59Z",
        "2025-03-31",
        "2025-04-01T00:00:00",
        "2025-05-10T08:30:00",
        "2025-05-31T12:00:00",
        "31/05/2025",
        None,
    ]
    rows = spark.createDataFrame(
        [(i, t) for i, t in enumerate(times)], "registro_id bigint, fecha_de_publicacion_del string"
    )
    path = os.path.join(scratch, "archivo")
    refresh.write_archive(rows, path)
    stored = spark.read.parquet(path)
    assert refresh.stored_max(stored, as_of, probes=2) == refresh.stored_max(
        stored.drop(*refresh.PARTITIONS), as_of
    )


def test_rerun_into_the_same_folder_appends_nothing_and_keeps_stored_files(spark, sf_dir, scratch):
    """A second daily run into the same folder reads the stored archive instead of rewriting it;
    the fetched rows it already loaded repeat stored rows and are not loaded again."""
    import glob
    import os

    first = refresh.daily_refresh(spark, sf_dir, out_dir=scratch).toPandas()
    stored = sorted(glob.glob(os.path.join(scratch, "archivo", "*", "*", "*.parquet")))
    second = refresh.daily_refresh(spark, sf_dir, out_dir=scratch).toPandas()
    assert len(second) == len(first)
    assert sorted(second["registro_id"]) == sorted(first["registro_id"])
    after = sorted(glob.glob(os.path.join(scratch, "archivo", "*", "*", "*.parquet")))
    assert set(stored) <= set(after)


def test_upsert_rerun_into_the_same_folder_keeps_the_table(spark, sf_dir, scratch):
    """Merging the same fetched rows again into the stored table changes no row."""
    cols = ["id_del_proceso", "id_adjudicacion", "registro_id", "origen"]
    first = refresh.current_awards_upsert(spark, sf_dir, out_dir=scratch).select(*cols)
    first = sorted(map(tuple, first.toPandas().astype(str).values))
    second = refresh.current_awards_upsert(spark, sf_dir, out_dir=scratch).select(*cols)
    assert sorted(map(tuple, second.toPandas().astype(str).values)) == first
