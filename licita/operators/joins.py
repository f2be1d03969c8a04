"""Join helpers: null-safe key conditions and broadcasts that are checked for size first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

BROADCAST_ROWS_CONF = "spark.licita.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES_CONF = "spark.licita.broadcastMaxBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Fixed cost counted per row and per non-text value when sizing a table for broadcast.
ROW_OVERHEAD_BYTES = 16
FIXED_VALUE_BYTES = 8


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """AND of ``left[a] <=> right[b]`` over the pairs: null matches null."""
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & left[a].eqNullSafe(right[b])
    return cond


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_byte_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def row_bytes(df: DataFrame) -> Column:
    """An estimate of one row's size in memory: text and binary by their length, nested
    values by the length of their JSON text, anything else a fixed width."""
    total = F.lit(ROW_OVERHEAD_BYTES).cast("bigint")
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (StringType, BinaryType)):
            size = F.octet_length(c)
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            size = F.octet_length(F.to_json(c))
        else:
            size = F.lit(FIXED_VALUE_BYTES)
        total = total + F.coalesce(size, F.lit(0)).cast("bigint")
    return total


def fits_broadcast(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> bool:
    """Whether ``df`` is small enough to ship to every executor: at most ``max_rows`` rows and
    an estimated ``max_bytes`` bytes.

    Every task counts its own rows, so only counts are moved; call it on a table that is cheap to
    read, such as a materialised one.
    """
    rows_limit = max_rows if max_rows is not None else broadcast_limit(df)
    bytes_limit = max_bytes if max_bytes is not None else broadcast_byte_limit(df)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes(df)).alias("b")).first()
    return stats["n"] <= rows_limit and (stats["b"] or 0) <= bytes_limit


def small_side(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df
