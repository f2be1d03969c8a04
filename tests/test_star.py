import pytest

from licita.operators.joins import BROADCAST_ROWS_CONF
from licita.plans import star, star_sql
from licita.schema import FACT_COLUMNS
from tests.compare import assert_same_rows

DIMENSION_JOBS = {
    "entidad": star.dim_entity,
    "proveedor": star.dim_supplier,
    "ubi_entidad": star.dim_entity_location,
    "ubi_proveedor": star.dim_supplier_location,
    "categoria": star.dim_category,
    "modalidad": star.dim_modality,
    "tipo_contrato": star.dim_contract_type,
}


@pytest.mark.parametrize("name", sorted(DIMENSION_JOBS))
def test_tuple_dimensions_match_sql(spark, sf_dir, duck, name):
    got = DIMENSION_JOBS[name](spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(star_sql.DIMENSION_SQL[name]).fetchdf())


def test_time_dimension_matches_sql(spark, sf_dir, duck):
    got = star.dim_time(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(star_sql.TIME_DIMENSION_SQL).fetchdf())


def test_fact_matches_sql_and_checks(spark, sf_dir, duck, scratch):
    fact = star.fact_process(spark, sf_dir, out_dir=scratch)
    got = fact.toPandas()
    assert list(got.columns) == FACT_COLUMNS
    assert_same_rows(got, duck.execute(star_sql.FACT_SQL).fetchdf())
    ids = [c for c in got.columns if c.endswith("_id")]
    assert not got[ids].isna().any().any()


def test_integrity_report_is_clean(spark, sf_dir, scratch):
    rows = star.star_integrity_check(spark, sf_dir, out_dir=scratch).collect()
    assert len(rows) == 8
    for r in rows:
        assert r.ids_densos and r.claves_nulas == 0 and r.huerfanas == 0 and r.discrepancias == 0


def test_flagship_matches_sql(spark, sf_dir, duck):
    got = star.awarded_by_department_quarter(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(star_sql.AWARDED_BY_DEPARTMENT_QUARTER_SQL).fetchdf())


@pytest.fixture()
def large_table_paths(spark):
    """A setting that makes every join a shuffle join, as when dimensions are too large to
    broadcast."""
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    yield
    spark.conf.unset(BROADCAST_ROWS_CONF)


def test_fact_on_large_table_paths_matches_sql(spark, sf_dir, duck, scratch, large_table_paths):
    got = star.fact_process(spark, sf_dir, out_dir=scratch).toPandas()
    assert_same_rows(got, duck.execute(star_sql.FACT_SQL).fetchdf())
    rows = star.star_integrity_check(spark, sf_dir, out_dir=scratch + "-check").collect()
    for r in rows:
        assert r.ids_densos and r.claves_nulas == 0 and r.huerfanas == 0 and r.discrepancias == 0


def test_one_pass_members_keep_nulls_within_their_own_dimension(spark):
    """Members of several dimensions built in one aggregation: a null inside a dimension's
    tuple is a member of its own, and nulls from one dimension do not leak into another."""
    from datetime import date

    from licita.operators.star import CATEGORY, ENTITY_LOCATION, TIME, build_dimensions

    rows = [
        ("p2", "a1", "Antioquia", "Medellín", "C1", date(2025, 3, 2)),
        ("p1", "a2", "Antioquia", None, None, date(2025, 3, 1)),
        ("p1", "a1", None, None, "C1", None),
        ("p3", "a1", "Antioquia", "Medellín", None, date(2025, 3, 1)),
    ]
    latest = spark.createDataFrame(
        rows,
        "id_del_proceso string, id_adjudicacion string, departamento_entidad string, "
        "ciudad_entidad string, codigo_principal_de_categoria string, dia_publicacion date",
    )
    dims = build_dimensions(latest, [ENTITY_LOCATION, CATEGORY, TIME])
    places = sorted(dims["ubi_entidad"].collect(), key=lambda r: r.ubi_entidad_id)
    assert [tuple(r) for r in places] == [
        (1, None, None),
        (2, "Antioquia", None),
        (3, "Antioquia", "Medellín"),
    ]
    codes = sorted(dims["categoria"].collect(), key=lambda r: r.categoria_id)
    assert [tuple(r) for r in codes] == [(1, "C1"), (2, None)]
    days = sorted(dims["tiempo"].collect(), key=lambda r: r.tiempo_id)
    assert [(r.tiempo_id, r.fecha) for r in days] == [(1, date(2025, 3, 1)), (2, date(2025, 3, 2))]


def test_fact_with_one_large_dimension_matches_sql(spark, sf_dir, duck, scratch):
    """Only the dimension with the most members is over the broadcast limit, so the fact takes
    one shuffle join with it and broadcast joins with the rest."""
    sizes = sorted(
        duck.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        for sql in [*star_sql.DIMENSION_SQL.values(), star_sql.TIME_DIMENSION_SQL]
    )
    assert sizes[-1] > sizes[-2]
    spark.conf.set(BROADCAST_ROWS_CONF, str(sizes[-1] - 1))
    try:
        got = star.fact_process(spark, sf_dir, out_dir=scratch).toPandas()
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
    assert_same_rows(got, duck.execute(star_sql.FACT_SQL).fetchdf())


def test_update_keeps_ids_and_changes_nothing_when_repeated(spark, sf_dir, duck, scratch):
    from licita.plans.common import FETCHED
    from licita.sources.tables import read_table

    updated = star.star_incremental_update(spark, sf_dir, out_dir=scratch).toPandas()
    assert_same_rows(updated, duck.execute(star_sql.UPDATED_FACT_SQL).fetchdf())
    arriving = read_table(spark, sf_dir, FETCHED)
    again = star.update_star(spark, f"{scratch}/despues", arriving, f"{scratch}/otra-vez")
    assert_same_rows(again["fact"].toPandas(), updated)
    for name in ("D_entidad", "D_tiempo"):
        before, after = (spark.read.parquet(f"{scratch}/{run}/{name}") for run in ("antes", "despues"))
        assert before.exceptAll(after).isEmpty() and after.count() == again[name].count()
    assert after.count() > before.count()


def test_integrity_report_finds_planted_faults(spark, sf_dir, scratch):
    """Made-up damage to three fact rows: no buyer, a buyer that doesn't exist, another row's buyer."""
    from pyspark.sql import functions as F

    from licita.operators.star import ALL_DIMENSIONS, integrity_report

    star.star_schema_build(spark, sf_dir, out_dir=scratch)
    tables = star.stored_star(spark, scratch)
    rows = tables["fact"].orderBy(*star.AWARD_KEY).limit(3).select(*star.AWARD_KEY, "entidad_id").collect()
    damage = F.col("entidad_id")
    for row, value in zip(rows, (F.lit(None), F.lit(10**9), F.lit(rows[2].entidad_id % 50 + 1))):
        here = (F.col("id_del_proceso") == row.id_del_proceso) & (F.col("id_adjudicacion") == row.id_adjudicacion)
        damage = F.when(here, value).otherwise(damage)
    fact = tables["fact"].withColumn("entidad_id", damage)
    dims = {d.name: tables[f"D_{d.name}"] for d in ALL_DIMENSIONS}
    report = {r.dimension: (r.claves_nulas, r.huerfanas, r.discrepancias) for r in
              integrity_report(tables["latest"], fact, dims).collect()}
    assert report.pop("entidad") == (1, 1, 1)
    assert set(report.values()) == {(0, 0, 0)}
