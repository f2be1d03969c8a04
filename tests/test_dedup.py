import pytest

from licita.plans import dedup, dedup_sql
from tests.compare import assert_same_rows

CASES = {
    "latest_per_process": dedup_sql.LATEST_PER_PROCESS_SQL,
    "latest_per_award": dedup_sql.LATEST_PER_AWARD_SQL,
    "duplicate_keys_process": dedup_sql.DUPLICATE_KEYS_PROCESS_SQL,
    "duplicate_keys_award": dedup_sql.DUPLICATE_KEYS_AWARD_SQL,
    "duplicate_rows": dedup_sql.DUPLICATE_ROWS_SQL,
    "differing_columns_process": dedup_sql.DIFFERING_COLUMNS_PROCESS_SQL,
    "differing_columns_award": dedup_sql.DIFFERING_COLUMNS_AWARD_SQL,
    "dedup_summary": dedup_sql.DEDUP_SUMMARY_SQL,
    "compare_dedup_grains": dedup_sql.COMPARE_DEDUP_GRAINS_SQL,
    "removed_rows_by_grain": dedup_sql.REMOVED_ROWS_BY_GRAIN_SQL,
    "missing_keys": dedup_sql.MISSING_KEYS_SQL,
    "fact_uniqueness_check": dedup_sql.FACT_UNIQUENESS_CHECK_SQL,
    "versions_of_process": dedup_sql.VERSIONS_OF_PROCESS_SQL,
    "dedup_audit_report": dedup_sql.DEDUP_AUDIT_REPORT_SQL,
    "award_version_history": dedup_sql.AWARD_VERSION_HISTORY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_dedup_jobs_match_sql(spark, sf_dir, duck, name):
    got = getattr(dedup, name)(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(CASES[name]).fetchdf())


def test_latest_is_idempotent(spark, sf_dir):
    from licita.operators.latest import latest_per_key
    from licita.schema import AWARD_KEY

    once = dedup.latest_per_award(spark, sf_dir)
    twice = latest_per_key(once, AWARD_KEY)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_grain_laws(spark, sf_dir):
    row = dedup.compare_dedup_grains(spark, sf_dir).first()
    assert row.solo_a + row.ambas == row.eliminadas_a
    assert row.solo_b + row.ambas == row.eliminadas_b


def test_history_of_one_award_spreads_over_ranges(spark):
    """One award with most of the rows, ties and missing versions, cut into many ranges."""
    from pyspark.sql import functions as F

    from licita.operators.history import with_changes

    made_up = [
        ("P1" if i % 7 else f"P{i}", i, None if i % 50 == 1 else i // 3, "ab"[i // 4 % 2], i % 5) for i in range(400)
    ]
    schema = "id_del_proceso string, registro_id bigint, version int, campo string, valor int"
    rows = spark.createDataFrame(made_up, schema).repartition(5)
    by_key = {}
    for row in sorted(made_up, key=lambda r: (r[0], -1 if r[2] is None else r[2], r[1])):
        by_key.setdefault(row[0], []).append(row)
    want = {}
    for versions in by_key.values():
        for i, (_, row_id, _, field, value) in enumerate(versions):
            before = versions[i - 1] if i else None
            changes = ["campo"] if before and before[3] != field else []
            want[row_id] = (i + 1, changes, value - before[4] if before else None)
    for ranges in (1, 7, 60):
        got = with_changes(rows, ["id_del_proceso"], ["campo"], F.col("valor"), ranges).collect()
        assert {r.registro_id: (r.orden, r.cambios, r.cambio_valor) for r in got} == want
