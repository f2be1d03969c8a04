"""Inequality indices against brute-force forms of their definitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from licita.operators.inequality import concentration_index, weighted_gini


def trapezoid_index(rank, weight, value):
    """1 - sum of (p_t - p_(t-1)) (L_t + L_(t-1)) over units sorted by ``rank``."""
    order = np.lexsort((np.arange(len(rank)), rank))
    n, v = np.asarray(weight, float)[order], np.asarray(value, float)[order]
    if v.sum() == 0:
        return None
    p = np.concatenate([[0.0], np.cumsum(n) / n.sum()])
    lc = np.concatenate([[0.0], np.cumsum(v) / v.sum()])
    return 1.0 - float(np.sum((p[1:] - p[:-1]) * (lc[1:] + lc[:-1])))


CASES = {
    # Made-up units: (rank, weight, value); ties in rank are broken by the unit id.
    "spread": [(1, 10, 5.0), (2, 20, 0.0), (3, 5, 40.0), (4, 30, 12.5), (5, 1, 3.0)],
    "ties_and_zero_weight": [(2, 10, 5.0), (2, 10, 7.0), (1, 0, 9.0), (3, 4, 0.0)],
    "all_first": [(1, 50, 100.0), (2, 25, 0.0), (3, 25, 0.0)],
    "equal_per_weight": [(1, 10, 20.0), (2, 30, 60.0), (3, 5, 10.0)],
    "no_value": [(1, 10, 0.0), (2, 20, 0.0)],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_concentration_index_matches_trapezoids(spark, name):
    units = CASES[name]
    df = spark.createDataFrame(
        [(i, r, w, v) for i, (r, w, v) in enumerate(units)],
        "id int, rango int, peso_u int, valor_u double",
    )
    got = concentration_index(
        df, [F.col("rango").asc(), F.col("id").asc()], "valor_u", "peso_u"
    ).first()
    ranks = [r + i * 1e-9 for i, (r, _, _) in enumerate(units)]
    want = trapezoid_index(ranks, [u[1] for u in units], [u[2] for u in units])
    assert got.unidades == len(units)
    if want is None:
        assert got.indice_concentracion is None
    else:
        assert got.indice_concentracion == pytest.approx(want, abs=1e-12)
    if name == "equal_per_weight":
        assert got.indice_concentracion == pytest.approx(0.0, abs=1e-12)
    if name == "all_first":
        assert got.indice_concentracion < 0


def test_weighted_gini_matches_pairwise_definition(spark):
    # Made-up incomes and weights in two groups, with repeated values and a zero income.
    rows = [
        ("a", 1, 100.0, 2.0),
        ("a", 2, 100.0, 1.0),
        ("a", 3, 0.0, 3.0),
        ("a", 4, 250.0, 0.5),
        ("b", 5, 10.0, 1.0),
        ("b", 6, 30.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "g string, id int, y double, w double")
    got = {r.g: r.gini for r in weighted_gini(df, ["g"], "y", "w", "id").collect()}
    for g in ("a", "b"):
        y = np.array([r[2] for r in rows if r[0] == g])
        w = np.array([r[3] for r in rows if r[0] == g])
        pairs = np.sum(np.outer(w, w) * np.abs(y[:, None] - y[None, :]))
        want = pairs / (2 * w.sum() ** 2 * (np.sum(w * y) / w.sum()))
        assert got[g] == pytest.approx(want, abs=1e-12)
