"""Least squares on panels with an effect per group and per period, from distributed sums."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shares of variation below this are rounding left over from the effects.
NOTHING_LEFT = 1e-9


@dataclass(frozen=True)
class PanelFit:
    rows: int
    groups: int
    slope: float | None
    partial_r2: float | None


def two_way_slope(panel: DataFrame, group: str, period: str, x: str, y: str) -> PanelFit:
    """Fit ``y`` = an effect per ``group`` + an effect per ``period`` + slope * ``x`` by least squares,
    on panels that may lack some periods of some groups.

    Group effects drop out by taking each group's means off its sums of products. What is left has a row
    and column per period, and only that matrix comes to the driver: the panel may have any number of
    groups. The slope is None when the effects alone determine ``x``.
    """
    periods = sorted(r[0] for r in panel.select(period).distinct().collect())
    means = panel.agg(F.avg(x), F.avg(y)).first()
    if not periods:
        return PanelFit(0, 0, None, None)
    terms = [F.col(x) - means[0], F.col(y) - means[1], *[(F.col(period) == p).cast("double") for p in periods]]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    per_group = panel.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(t) for t in terms]).alias("s"),
        F.array(*[F.sum(terms[i] * terms[j]) for i, j in pairs]).alias("p"),
    )
    within = [
        F.sum(F.col("p")[k] - F.col("s")[i] * F.col("s")[j] / F.col("n")) for k, (i, j) in enumerate(pairs)
    ]
    n, groups, sxx, syy, *sums = per_group.agg(
        F.sum("n"), F.count(F.lit(1)), F.sum(F.col("p")[0]), F.sum(F.col("p")[len(terms)]), *within
    ).first()
    products = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    effects = products[2:, 2:]
    rest = products[:2, :2] - products[:2, 2:] @ np.linalg.pinv(effects, rcond=1e-10, hermitian=True) @ products[2:, :2]
    if rest[0, 0] <= NOTHING_LEFT * max(sxx, 1e-300):
        return PanelFit(n, groups, None, None)
    fits = rest[1, 1] > NOTHING_LEFT * max(syy, 1e-300)
    explained = float(rest[0, 1] ** 2 / (rest[0, 0] * rest[1, 1])) if fits else None
    return PanelFit(n, groups, float(rest[0, 1] / rest[0, 0]), explained)
