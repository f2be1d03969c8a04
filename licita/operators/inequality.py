"""Inequality and concentration indices as distributed aggregations.

The weighted Gini index needs, for each value, the weight of all values below it. That running
weight comes from a range-partitioned running total, so a large group (one department holding
most households) is spread over many tasks instead of one window partition.

For values y_i with weights w_i sorted ascending, C_i the running weight up to and including i,
W the total weight and S = sum w_i y_i:

    sum_i sum_j w_i w_j |y_i - y_j| = 2 * (sum_i w_i y_i (2 C_i - w_i) - W S)

and the Gini index is that sum over 2 W^2 times the weighted mean S / W, which is
(sum_i w_i y_i (2 C_i - w_i) - W S) / (W S). Ties may be ordered either way.

The concentration index of a value across units ranked by another variable is one minus twice
the area under the concentration curve (cumulative share of the value against cumulative share
of the weight, in rank order). With units in that order, v_t the value of unit t, n_t its
weight, V_t the running value up to and including t, and N and V the totals, the trapezoids
sum to sum_t n_t (2 V_t - v_t) / (N V), so the index is 1 minus that: one running total and
one aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita.operators.numbering import running_total


def weighted_gini(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weight: str,
    tiebreak: str,
    count_as: str = "n",
) -> DataFrame:
    """Per group: rows and the weighted Gini index of ``value`` (null when the mean is 0)."""
    rows = df.select(
        *group_cols,
        F.col(value).cast("double").alias("_y"),
        F.col(weight).cast("double").alias("_w"),
        tiebreak,
    )
    cum = running_total(
        rows, [F.col("_y").asc(), F.col(tiebreak).asc()], F.col("_w"), "_c", group_cols
    )
    agg = cum.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(count_as),
        F.sum("_w").alias("_W"),
        F.sum(F.col("_w") * F.col("_y")).alias("_S"),
        F.sum(F.col("_w") * F.col("_y") * (2 * F.col("_c") - F.col("_w"))).alias("_A"),
    )
    gini = F.when(
        F.col("_S") != 0,
        (F.col("_A") - F.col("_W") * F.col("_S")) / (F.col("_W") * F.col("_S")),
    )
    return agg.select(*group_cols, count_as, gini.alias("gini"))


def herfindahl(
    df: DataFrame, group_col: str, member_col: str, value: str
) -> DataFrame:
    """Per group: total, distinct members, Herfindahl index (sum of squared shares) and the
    largest share, from one aggregation per (group, member) and one per group."""
    per_member = df.groupBy(group_col, member_col).agg(F.sum(value).alias("_v"))
    return per_member.groupBy(group_col).agg(
        F.sum("_v").alias("total"),
        F.count(F.lit(1)).alias("proveedores"),
        F.sum(F.pow(F.col("_v").cast("double"), 2)).alias("_s2"),
        F.max("_v").alias("_max"),
    ).select(
        group_col,
        F.col("total").cast("decimal(38,2)").alias("total"),
        "proveedores",
        (F.col("_s2") / F.pow(F.col("total").cast("double"), 2)).alias("hhi"),
        (F.col("_max").cast("double") / F.col("total").cast("double")).alias("cuota_max"),
    )


def concentration_index(
    df: DataFrame, order: Sequence[Column], value: str, weight: str
) -> DataFrame:
    """One row: ``unidades``, the total ``weight`` as ``peso``, the total ``value`` as
    ``valor`` (its own type) and ``indice_concentracion`` of ``value`` across the rows in
    ``order`` (first = lowest rank), each weighted by ``weight``; null when the total value is 0.

    Negative when the value concentrates in the first-ranked rows, positive when in the last.
    ``order`` should be a total order so that the index is deterministic.
    """
    rows = df.withColumns(
        {"_n": F.col(weight).cast("double"), "_v": F.col(value).cast("double")}
    )
    cum = running_total(rows, order, F.col("_v"), "_cv")
    totals = cum.agg(
        F.count(F.lit(1)).alias("unidades"),
        F.sum(weight).alias("peso"),
        F.sum(value).alias("valor"),
        F.sum("_n").alias("_N"),
        F.sum("_v").alias("_V"),
        F.sum(F.col("_n") * (2 * F.col("_cv") - F.col("_v"))).alias("_A"),
    )
    index = F.when(F.col("_V") != 0, F.lit(1.0) - F.col("_A") / (F.col("_N") * F.col("_V")))
    return totals.select("unidades", "peso", "valor", index.alias("indice_concentracion"))
