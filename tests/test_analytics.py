import numpy as np
import pytest

from licita.plans import analytics, analytics_sql, survey
from tests.compare import assert_same_rows

CASES = {
    "spending_by_category_quarter": (analytics, analytics_sql.SPENDING_BY_CATEGORY_QUARTER_SQL),
    "top_suppliers_by_award": (analytics, analytics_sql.TOP_SUPPLIERS_BY_AWARD_SQL),
    "awards_by_modality_year": (analytics, analytics_sql.AWARDS_BY_MODALITY_YEAR_SQL),
    "supplier_concentration_by_entity": (
        analytics,
        analytics_sql.SUPPLIER_CONCENTRATION_BY_ENTITY_SQL,
    ),
    "competition_by_modality": (analytics, analytics_sql.COMPETITION_BY_MODALITY_SQL),
    "territorial_spending_per_capita": (
        analytics,
        analytics_sql.TERRITORIAL_SPENDING_PER_CAPITA_SQL,
    ),
    "spending_gap_indicator": (analytics, analytics_sql.SPENDING_GAP_INDICATOR_SQL),
    "spending_gini_across_municipalities": (
        analytics,
        analytics_sql.SPENDING_GINI_ACROSS_MUNICIPALITIES_SQL,
    ),
    "awards_by_buyer_municipality": (
        analytics,
        analytics_sql.AWARDS_BY_BUYER_MUNICIPALITY_SQL,
    ),
    "supplier_location_mismatch": (analytics, analytics_sql.SUPPLIER_LOCATION_MISMATCH_SQL),
    "award_lead_time_by_modality": (analytics, analytics_sql.AWARD_LEAD_TIME_BY_MODALITY_SQL),
    "entity_name_variants": (analytics, analytics_sql.ENTITY_NAME_VARIANTS_SQL),
    "supplier_tax_id_cleaning": (analytics, analytics_sql.SUPPLIER_TAX_ID_CLEANING_SQL),
    "survey_weighted_indicators": (survey, analytics_sql.SURVEY_WEIGHTED_INDICATORS_SQL),
    "income_gini_by_department": (survey, analytics_sql.INCOME_GINI_BY_DEPARTMENT_SQL),
    "territory_code_cleaning": (survey, analytics_sql.TERRITORY_CODE_CLEANING_SQL),
    "spending_vs_poverty_correlation": (
        survey,
        analytics_sql.SPENDING_VS_POVERTY_CORRELATION_SQL,
    ),
    "spending_concentration_by_poverty": (
        survey,
        analytics_sql.SPENDING_CONCENTRATION_BY_POVERTY_SQL,
    ),
    "spending_poverty_correlation_by_category": (
        survey,
        analytics_sql.SPENDING_POVERTY_CORRELATION_BY_CATEGORY_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_analytics_jobs_match_sql(spark, sf_dir, duck, name):
    module, sql = CASES[name]
    got = getattr(module, name)(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(sql).fetchdf(), digits=6)


def test_distinct_suppliers_within_tolerance(spark, sf_dir, duck):
    got = analytics.approx_distinct_suppliers_by_department(spark, sf_dir).toPandas()
    exact = duck.execute(analytics_sql.EXACT_DISTINCT_SUPPLIERS_SQL).fetchdf()
    merged = exact.merge(got, on="departamento_entidad", how="outer", suffixes=("", "_a"))
    assert not merged.isna()[["proveedores", "proveedores_a"]].any().any()
    assert (merged["filas"] == merged["filas_a"]).all()
    for e, a in zip(merged["proveedores"], merged["proveedores_a"]):
        assert abs(a - e) <= (2 if e < 40 else 0.05 * e)


def test_quantiles_within_rank_tolerance(spark, sf_dir, duck):
    got = analytics.approx_award_value_quantiles(spark, sf_dir).toPandas()
    values = duck.execute(analytics_sql.AWARD_VALUES_BY_MODALITY_SQL).fetchdf()
    for _, row in got.iterrows():
        v = np.sort(
            values.loc[
                values["modalidad_de_contratacion"] == row["modalidad_de_contratacion"], "valor"
            ].astype(float).to_numpy()
        )
        n = len(v)
        assert row["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            target = int(np.ceil(q * n))
            lo = np.searchsorted(v, float(row[col]), side="left") + 1
            hi = np.searchsorted(v, float(row[col]), side="right")
            assert lo <= hi, f"{col} is not a value of the group"
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_regression_matches_least_squares(spark, sf_dir):
    feats = survey.department_features(spark, sf_dir).dropna(
        subset=["tasa", *survey.REGRESSORS]
    ).toPandas()
    x = np.column_stack([feats[c].to_numpy(float) for c in survey.REGRESSORS] + [np.ones(len(feats))])
    beta, *_ = np.linalg.lstsq(x, feats["tasa"].to_numpy(float), rcond=None)
    got = survey.spending_poverty_regression(spark, sf_dir).toPandas().set_index("termino")
    for i, name in enumerate(survey.REGRESSORS + ["intercepto"]):
        assert got.loc[name, "coeficiente"] == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
    assert (got["departamentos"] == len(feats)).all()
