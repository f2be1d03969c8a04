"""The panel against SQL, and both models against dense fits of the same rows."""

import numpy as np
import pytest

from licita.operators.panel import two_way_slope
from licita.plans import panel, panel_sql
from tests.compare import assert_same_rows

SCHEMA = "g string, t int, x double, y double"


def dense_fit(rows):
    """Slope and partial R2 from one column per group and period."""
    groups, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    effects = np.array([[r[0] == g for g in groups] + [r[1] == t for t in periods] for r in rows], float)
    x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    rest_x, rest_y = (v - effects @ np.linalg.lstsq(effects, v, rcond=None)[0] for v in (x, y))
    slope = rest_x @ rest_y / (rest_x @ rest_x)
    return slope, 1 - np.sum((rest_y - slope * rest_x) ** 2) / np.sum(rest_y**2)


def made_up_panel():
    """An incomplete panel: some groups lack periods, one has a single period."""
    rng = np.random.default_rng(5)
    rows = [(f"g{g}", 2020 + t, g * 1e5 + rng.normal(0, 40) + t * 30, 0.0) for g in range(9) for t in range(4)]
    rows = [(g, t, x, 3e-4 * x + 0.1 * t + rng.normal(0, 0.01)) for g, t, x, _ in rows]
    return [r for i, r in enumerate(rows) if i % 5 != 3 and not (r[0] == "g8" and r[1] > 2020)]


def test_slope_equals_a_dense_fit(spark):
    rows = made_up_panel()
    fit = two_way_slope(spark.createDataFrame(rows, SCHEMA), "g", "t", "x", "y")
    assert (fit.slope, fit.partial_r2) == pytest.approx(dense_fit(rows), rel=1e-5)
    assert (fit.rows, fit.groups) == (len(rows), 9)
    moved = [(g, t, x + 5e4 * (g == "g1") - 700 * (t == 2021), y) for g, t, x, y in rows]
    again = two_way_slope(spark.createDataFrame(moved, SCHEMA), "g", "t", "x", "y")
    assert (again.slope, again.partial_r2) == pytest.approx((fit.slope, fit.partial_r2), rel=1e-6)


def test_no_slope_where_effects_determine_x(spark):
    rows = [(f"g{g}", t, 100.0 * g + t, float(g * t)) for g in range(4) for t in range(3)]
    assert two_way_slope(spark.createDataFrame(rows, SCHEMA), "g", "t", "x", "y").slope is None
    assert two_way_slope(spark.createDataFrame([], SCHEMA), "g", "t", "x", "y").rows == 0


def test_panel_matches_sql(spark, sf_dir, duck):
    got = panel.territory_year_panel(spark, sf_dir).toPandas()
    assert_same_rows(got, duck.execute(panel_sql.TERRITORY_YEAR_PANEL_SQL).fetchdf())
    fit = panel.spending_effect_over_time(spark, sf_dir).first()
    used = got.dropna(subset=["per_capita", "tasa_pobreza"])
    rows = list(used[["codigo_departamento", "anio", "per_capita", "tasa_pobreza"]].itertuples(index=False, name=None))
    assert (fit.pendiente, fit.r2_parcial) == pytest.approx(dense_fit(rows), rel=1e-4)


def test_poverty_model_is_at_the_maximum_of_the_likelihood(spark, sf_dir):
    """Newton's method on the same rows gives the same coefficients."""
    rows, terms = panel.household_features(spark, sf_dir)
    data = rows.toPandas()
    x = np.column_stack([np.ones(len(data)), data[terms].to_numpy()])
    y, w = data.pobre.to_numpy(float), data.factor_expansion.to_numpy()
    scale = np.abs(x).max(axis=0)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x / scale) @ beta))
        hessian = (x / scale).T @ ((x / scale) * (w * p * (1 - p))[:, None])
        beta += np.linalg.solve(hessian, (x / scale).T @ (w * (y - p)))
    found = {r.termino: r.coeficiente for r in panel.household_poverty_model(spark, sf_dir).collect()}
    assert found == pytest.approx(dict(zip(["constante", *terms], beta / scale)), rel=2e-3, abs=2e-5)
