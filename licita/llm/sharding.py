"""A uniform shuffle of rows into shards of exact size.

A hypergeometric communication matrix says how many rows each input partition sends to each
shard: the counts a full shuffle would give, drawn without moving a row. Every partition puts its
own rows in random order and deals them out by its line of the matrix; each shard then puts what
it received in random order again. Rows are exchanged once.

Only DataFrame functions touch rows. The matrix has one line per partition and is drawn from the
row counts of the partitions.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from licita.llm.store import written

SHARDS = 8
ROWS_PER_BLOCK = 4096
# numpy draws hypergeometric counts exactly below this many rows.
EXACT_ROWS = 1_000_000_000


def communication_matrix(
    partition_rows: list[int], shard_rows: list[int], seed: int
) -> list[list[int]]:
    """Rows each partition sends to each shard, distributed as in a uniform shuffle; lines sum to
    ``partition_rows`` and columns to ``shard_rows``.

    While more than ``EXACT_ROWS`` rows are left, a partition's share is too small for draws
    with and without replacement to differ, and binomial draws within the free places are used.
    """
    random = np.random.default_rng(seed)
    free = np.array(shard_rows, dtype=np.int64)
    matrix = []
    for rows in partition_rows:
        if free.sum() < EXACT_ROWS:
            line = random.multivariate_hypergeometric(free, rows, method="marginals")
        else:
            line = np.zeros_like(free)
            for i in range(len(free)):
                rest, later = rows - line.sum(), free[i + 1 :].sum()
                drawn = random.binomial(rest, free[i] / (free[i] + later)) if rest else 0
                line[i] = min(max(drawn, rest - later), free[i])
        free -= line
        matrix.append(line.tolist())
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless from
    0). Row counts of shards differ by one at most; every order of all rows is equally likely.

    Columns of ``df`` called ``shard`` or ``slot`` are replaced. The result depends on ``seed``
    and on how ``df`` is partitioned.
    """
    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    row = F.monotonically_increasing_id()
    staged = written(
        df.select(
            F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
            F.spark_partition_id().alias("part"),
            F.xxhash64(F.lit(seed), row).alias("first_key"),
        )
        .sortWithinPartitions("first_key")
        .select("row", "part", row.bitwiseAND(F.lit((1 << 33) - 1)).alias("nth")),
        "permuted-partitions",
    )
    counts = sorted((r["part"], r["count"]) for r in staged.groupBy("part").count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([n for _, n in counts], sizes, seed)
    ends = df.sparkSession.createDataFrame(
        [(part, np.cumsum(line).tolist()) for (part, _), line in zip(counts, matrix)],
        "part int, ends array<bigint>",
    )
    blocks = max(1, total // shards // ROWS_PER_BLOCK)
    # The matrix is on the driver already and has one short line per partition.
    dealt = staged.join(F.broadcast(ends), "part").select(
        "row",
        F.size(F.filter("ends", lambda end: end <= F.col("nth"))).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "part", "nth").alias("key"),
        "part",
        "nth",
    )
    dealt = dealt.withColumn("block", F.pmod("key", F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "block").orderBy("key", "part", "nth")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "block"])
        .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
