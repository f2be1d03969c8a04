"""Adding up, row by row, what a table says about the keys of each row.

A few keys (common words, common token pairs) stand in most rows, while most keys stand in few. The
common ones go to every executor in a table of bounded size, so their many rows are never
shuffled; the others meet the table in a shuffle join, where none of them is frequent enough to
overload a task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_KEYS = 400_000
# Longer texts are looked up by shuffle, so that the common keys take a bounded number of bytes.
COMMON_KEY_BYTES = 64


def entry_lists(keys: pa.Array, times: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """One list of ``(key, times)`` per row, the next ``sizes[i]`` entries for row ``i``."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))]).astype(np.int32)
    entries = pa.StructArray.from_arrays([keys, pa.array(times, pa.int32())], names=["key", "times"])
    return pa.ListArray.from_arrays(pa.array(ends), entries)


def entries_of(rows: DataFrame) -> DataFrame:
    """``row, key, times`` of a table with ``row`` and a list of entries in each row."""
    return rows.select("row", F.inline("entries"))


def common_weight(table: DataFrame, weight: str, keys: int = COMMON_KEYS) -> int:
    """The smallest power of two that at most ``keys`` rows of ``table`` reach in ``weight``."""
    powers = table.groupBy(F.floor(F.log2(weight)).cast("int").alias("power")).count()
    least, found = 62, 0
    for power, count in sorted(powers.collect(), reverse=True):
        found += count
        if found > keys:
            break
        least = power
    return 1 << least


def sums_per_row(
    rows: DataFrame, table: DataFrame, weight: str, values: Sequence[str], keys: int = COMMON_KEYS
) -> DataFrame:
    """``row`` and, for each of ``values``, the sum over the row's entries of times x value.

    ``table`` has one row per ``key`` with ``weight``, the number of rows or entries that hold it.
    """
    common = F.col(weight) >= common_weight(table, weight, keys)
    if dict(table.dtypes)["key"] == "string":
        common = common & (F.octet_length("key") <= COMMON_KEY_BYTES)
    known = F.broadcast(table.where(common).select("key", *values))
    entries = entries_of(rows)
    rest = entries.join(known.select("key"), "key", "left_anti")
    parts = [entries.join(known, "key"), rest.join(table.where(~common).select("key", *values), "key")]
    sums = [
        part.groupBy("row").agg(*[F.sum(F.col("times") * F.col(v)).alias(v) for v in values])
        for part in parts
    ]
    return sums[0].unionByName(sums[1]).groupBy("row").agg(*[F.sum(v).alias(v) for v in values])
