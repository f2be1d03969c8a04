"""Audits of versioned records: repeated keys, differing columns and what a dedup removed.

All of them are aggregations with map-side partial aggregation or joins on the unique load row
id, so a key holding a large share of the rows never has to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.functions.nested import comparable
from licita.operators.joins import null_safe_on
from licita.operators.latest import latest_per_key, newest_first


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_as: str = "filas") -> DataFrame:
    """Keys (nulls forming groups like values) that occur on two or more rows, with the count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as)).where(F.col(count_as) > 1)


def rows_with_repeated_key(
    df: DataFrame, keys: Sequence[str], count_as: str = "filas_clave"
) -> DataFrame:
    """Every row whose key occurs on two or more rows, with that count.

    The repeated keys are found by aggregation and joined back null-safe; adaptive execution
    splits a hot key's partition on the large side of the join.
    """
    repeated = duplicate_keys(df, keys, count_as)
    renamed = repeated.select(*[F.col(k).alias(f"_k_{k}") for k in keys], count_as)
    joined = df.join(renamed, null_safe_on(df, renamed, [(k, f"_k_{k}") for k in keys]), "inner")
    return joined.drop(*[f"_k_{k}" for k in keys])


def differing_columns(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    count_as: str = "filas",
    names_as: str = "columnas",
) -> DataFrame:
    """For each non-null key with two or more rows: the sorted names of ``fields`` that hold two
    or more distinct non-null values among its rows (null against a value is no difference).

    A field differs exactly when its minimum and maximum differ, which avoids one distinct
    aggregation per field. Nested fields are compared by their contents, whatever the order of keys.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    aggs = [F.count(F.lit(1)).alias(count_as)]
    for c in fields:
        value = comparable(F.col(c), df.schema[c].dataType)
        aggs.append((F.min(value) != F.max(value)).alias(f"_d_{c}"))
    grouped = df.where(cond).groupBy(*keys).agg(*aggs).where(F.col(count_as) > 1)
    names = F.array(
        *[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in sorted(fields)]
    )
    return grouped.select(*keys, count_as, F.array_compact(names).alias(names_as))


def kept_ids(df: DataFrame, keys: Sequence[str], id_col: str = "registro_id") -> DataFrame:
    """Load row ids of the rows the latest-version dedup on ``keys`` keeps."""
    slim = df.select(*keys, "version", id_col)
    return latest_per_key(slim, keys, newest_first("version", id_col)).select(id_col)


def removal_flags(
    df: DataFrame,
    grains: dict[str, Sequence[str]],
    id_col: str = "registro_id",
) -> DataFrame:
    """Add a boolean ``kept_<grain>`` per grain: whether that grain's dedup keeps the row.

    Each grain's kept ids come from a top-1-per-key window over a slim projection, then are
    joined back on the unique load row id.
    """
    out = df
    for name, keys in grains.items():
        kept = kept_ids(df, keys, id_col).select(
            F.col(id_col).alias(f"_kept_{name}"), F.lit(True).alias(f"kept_{name}")
        )
        out = out.join(kept, out[id_col] == kept[f"_kept_{name}"], "left").drop(f"_kept_{name}")
        out = out.withColumn(f"kept_{name}", F.coalesce(F.col(f"kept_{name}"), F.lit(False)))
    return out
