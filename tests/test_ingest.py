import pytest

from licita.plans import ingest, ingest_sql
from tests.compare import assert_same_rows

CASES = {
    "page_records": ingest_sql.PAGE_RECORDS_SQL,
    "ingest_report": ingest_sql.INGEST_REPORT_SQL,
    "column_catalog": ingest_sql.COLUMN_CATALOG_SQL,
    "page_edge_repeats": ingest_sql.PAGE_EDGE_REPEATS_SQL,
    "schema_drift_report": ingest_sql.SCHEMA_DRIFT_REPORT_SQL,
    "source_profile": ingest_sql.SOURCE_PROFILE_SQL,
    "quarterly_backfill": ingest_sql.QUARTERLY_BACKFILL_SQL,
    "semester_backfill": ingest_sql.SEMESTER_BACKFILL_SQL,
    "archive_union": ingest_sql.ARCHIVE_UNION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_ingest_jobs_match_sql(spark, sf_dir, duck, name):
    got = getattr(ingest, name)(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(CASES[name]).fetchdf())


def test_backfill_rerun_gives_same_rows(spark, sf_dir, scratch):
    first = ingest.quarterly_backfill(spark, sf_dir, out_dir=scratch).toPandas()
    again = ingest.quarterly_backfill(spark, sf_dir, out_dir=scratch).toPandas()
    assert len(first) > 0
    assert_same_rows(again, first)


def test_a_period_that_fails_later_keeps_its_stored_rows(spark, small_dir, scratch):
    """The second run gets made-up failures: one period has lost a page, one comes back empty."""
    import os

    from pyspark.sql import functions as F

    first = ingest.quarterly_backfill(spark, small_dir, f"{scratch}/out")
    counts = {r.periodo: r["count"] for r in first.groupBy("periodo").count().collect()}
    pages = spark.read.parquet(f"{small_dir}/paginas_api.parquet").where("periodo rlike '_Q'")
    report = {r.periodo: r.estado for r in spark.read.parquet(f"{scratch}/out/reporte").collect()}
    failing, empty = [p for p in sorted(counts) if report[p] == "guardado"][:2]
    broken = pages.withColumns({
        "estado_http": F.when(
            (F.col("periodo") == failing) & (F.col("desplazamiento") == 0), 503
        ).otherwise(F.col("estado_http")),
        "cuerpo": F.when(F.col("periodo") == empty, "[]").otherwise(F.col("cuerpo")),
    })
    os.makedirs(f"{scratch}/again")
    broken.write.parquet(f"{scratch}/again/paginas_api.parquet")
    again = ingest.quarterly_backfill(spark, f"{scratch}/again", f"{scratch}/out")
    assert {r.periodo: r["count"] for r in again.groupBy("periodo").count().collect()} == counts
    report = {r.periodo: r.estado for r in spark.read.parquet(f"{scratch}/out/reporte").collect()}
    assert (report[failing], report[empty]) == ("fallido", "vacio")
