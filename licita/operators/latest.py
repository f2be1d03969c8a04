"""Latest version per business key.

A record is published several times; each version carries its publication and last-publication
times. Keeping the newest version per key is a top-1-per-group ``row_number`` window: Spark plans
it with a partial ``WindowGroupLimit`` before the shuffle, so a key with millions of versions is
cut to one row per input partition map-side and never lands whole in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from licita.functions.timeparse import text_on_or_after, time_text, version_time
from licita.schema import LAST_PUBLISHED, PUBLISHED


def newest_first(version: str = "version", tiebreak: str = "registro_id") -> list[Column]:
    """Greatest version first, a null version oldest, ties to the larger load row id."""
    return [F.col(version).desc_nulls_last(), F.col(tiebreak).desc()]


def with_version(df: DataFrame, name: str = "version") -> DataFrame:
    """Add the parsed version time: last publication, else publication."""
    return df.withColumn(name, version_time(LAST_PUBLISHED, PUBLISHED))


def published_since(df: DataFrame, cutoff: str, published_as: str = "publicado") -> DataFrame:
    """Rows whose parsed publication time is on or after ``cutoff``; null dates fall out.

    The parsed time is kept as ``published_as`` for later calendar grouping. A weaker test on
    the raw text goes first so that the Parquet scan can skip data before the cutoff.
    """
    return (
        df.where(text_on_or_after(PUBLISHED, cutoff))
        .withColumn(published_as, time_text(PUBLISHED))
        .where(F.col(published_as) >= F.lit(cutoff).cast("timestamp_ntz"))
    )


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key part."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per non-null key: the first in ``order`` (default: newest version, larger id)."""
    order = list(order) if order is not None else newest_first()
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        non_null_keys(df, keys)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
