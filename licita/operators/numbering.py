"""Running totals and row numbers over a total order, without a single-partition window.

A global ``row_number()`` (a window with no partition) moves every row into one task. Here the
rows are range-partitioned on the order, each range is materialised once (so every pass sees the
same ranges), per-range totals are summed into offsets on a table of one row per range and group,
and each range is then numbered on its own. The result equals the global window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from licita.operators.joins import null_safe_on, small_side
from licita.session import materialise


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: Column,
    out: str,
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows up to and including this one, in
    ``order``, within each group of ``group_cols``.

    ``order`` should be a total order inside a group so the result is deterministic.
    """
    group_cols = list(group_cols)
    n = _partitions(df, partitions)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ranged = materialise(
        df.withColumn("_value", value)
        .repartitionByRange(n, *keys)
        .withColumn("_range", F.spark_partition_id())
    )
    per_range = ranged.groupBy("_range", *group_cols).agg(F.sum("_value").alias("_range_total"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_range.select(
        F.col("_range").alias("_o_range"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"),
    )
    pairs = [("_range", "_o_range")] + [(g, f"_o_{g}") for g in group_cols]
    offsets = small_side(offsets)
    within = Window.partitionBy("_range", *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = ranged.join(offsets, null_safe_on(ranged, offsets, pairs), "inner")
    return joined.withColumn(out, F.sum("_value").over(within) + F.col("_offset")).drop(
        "_value", "_range", "_offset", "_o_range", *[f"_o_{g}" for g in group_cols]
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1..N following a total ``order`` (within each group of ``group_cols``)."""
    numbered = running_total(df, order, F.lit(1).cast("bigint"), out, group_cols, partitions)
    return numbered.withColumn(out, F.col(out).cast("bigint"))
