"""Comparing each version of a record with the one before it.

Rows are dealt out in ranges of the order (key, version, load id), so that one key with very many versions
is spread over tasks like any other rows. Each range gets the last row of the range before it, which is
all that a comparison with the previous row can need from elsewhere.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from licita.session import materialise


def _fingerprint(column: str) -> Column:
    """64 bits that differ for different texts; null stays null."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column)).alias(f"_h_{column}")


def with_changes(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str], amount: Column, ranges: int | None = None
) -> DataFrame:
    """``registro_id``, the keys, ``orden``, ``version``, ``cambios`` and ``cambio_valor`` of rows with
    non-null keys: the place of each version of its key (a null version first, ties by load id), the sorted
    names of ``fields`` that differ from the version before, and by how much ``amount`` does.

    Fields travel as fingerprints, not as text.
    """
    n = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*keys, "version", "registro_id"]
    carried = [f"_h_{f}" for f in sorted(fields)] + ["_amount"]
    narrow = rows.select(*order, *map(_fingerprint, fields), amount.alias("_amount"))
    ranged = materialise(
        narrow.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order]).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # One row per range.
    ends = ranged.groupBy("_range").agg(
        F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order, *carried)).alias("last")
    )
    before = F.lag("last").over(Window.orderBy("_range"))
    handed_on = ends.select("_range", before.alias("last")).where("last is not null").select("last.*", "_range")
    both = ranged.withColumn("_own", F.lit(True)).unionByName(handed_on.withColumn("_own", F.lit(False)))

    here = Window.partitionBy("_range", *keys).orderBy("_own", *[F.col(c).asc_nulls_first() for c in order[-2:]])
    compared = both.withColumns(
        {"_before": F.lag(F.struct(*carried)).over(here), "_place": F.count_if("_own").over(here)}
    ).where("_own")
    changed = [
        F.when(~F.col(f"_h_{f}").eqNullSafe(F.col("_before")[f"_h_{f}"]), F.lit(f)) for f in sorted(fields)
    ]
    changes = F.when(F.col("_before").isNotNull(), F.array_compact(F.array(*changed))).otherwise(
        F.array().cast("array<string>")
    )
    earlier = F.broadcast(_earlier_versions(ranged, ends, keys))
    return compared.join(earlier, ["_range", *keys], "left").select(
        "registro_id",
        *keys,
        (F.col("_place") + F.coalesce("_earlier", F.lit(0))).cast("int").alias("orden"),
        "version",
        changes.alias("cambios"),
        (F.col("_amount") - F.col("_before._amount")).cast("decimal(24,2)").alias("cambio_valor"),
    )


def _earlier_versions(ranged: DataFrame, ends: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many versions of a key lie in earlier ranges. Only a range's first and last key can go on in
    another range, so this has two rows per range at most."""
    sides = [F.struct(*[F.col(side)[k].alias(k) for k in keys]) for side in ("first", "last")]
    edges = F.broadcast(ends.select("_range", F.inline(F.array_distinct(F.array(*sides)))))
    counts = ranged.join(edges, ["_range", *keys]).groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_range", *keys, F.sum("n").over(earlier).alias("_earlier"))
