import pytest

from licita.plans import profile, profile_sql
from tests.compare import assert_same_rows

CASES = {
    "table_shape": profile_sql.TABLE_SHAPE_SQL,
    "date_bounds": profile_sql.DATE_BOUNDS_SQL,
    "null_date_count": profile_sql.NULL_DATE_COUNT_SQL,
    "daily_counts": profile_sql.DAILY_COUNTS_SQL,
    "rows_per_period": profile_sql.ROWS_PER_PERIOD_SQL,
    "exact_duplicate_rows": profile_sql.EXACT_DUPLICATE_ROWS_SQL,
    "ordered_page": profile_sql.ORDERED_PAGE_SQL,
    "quarter_ranges": profile_sql.QUARTER_RANGES_SQL,
    "semester_ranges": profile_sql.SEMESTER_RANGES_SQL,
    "archive_file_audit": profile_sql.ARCHIVE_FILE_AUDIT_SQL,
    "typed_records": profile_sql.TYPED_RECORDS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_profile_jobs_match_sql(spark, sf_dir, duck, name):
    got = getattr(profile, name)(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(CASES[name]).fetchdf())


def test_quarter_ranges_shape(spark, sf_dir):
    rows = profile.quarter_ranges(spark, sf_dir).orderBy("k").collect()
    assert len(rows) == 47
    assert str(rows[0].fin) == "2015-03-31 00:00:00"
    assert str(rows[-1].inicio) == "2026-07-01 00:00:00"
    for a, b in zip(rows, rows[1:]):
        assert a.fin_exclusivo == b.inicio


def test_ordered_slices_cover_every_row_once(spark, sf_dir):
    from licita.plans.common import archive

    total = archive(spark, sf_dir).count()
    seen = []
    for off in range(0, total, 3000):
        part = profile.ordered_page(spark, sf_dir, offset=off, limit=3000)
        seen.extend(r.registro_id for r in part.select("registro_id").collect())
    assert len(seen) == total == len(set(seen))


def test_an_ordered_slice_inside_the_table_matches_sql(spark, sf_dir, duck):
    sql = profile_sql.ORDERED_PAGE_SQL.replace("200000", "1500").replace("100000", "1000")
    got = profile.ordered_page(spark, sf_dir, offset=1000, limit=500).toPandas()
    assert len(got) == 500
    assert_same_rows(got, duck.execute(sql).fetchdf())
