"""Connected components of a graph held as an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.llm.store import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (bigint columns ``a``, ``b``), where
    ``component`` is the smallest node reachable.

    Alternates two local steps until nothing changes: every node's larger neighbours are linked
    to the smallest node around it, then its smaller neighbours are. Each turns the graph into
    stars in a number of rounds that grows with the logarithm of its size. Minima are aggregated
    before the shuffle, so a node with very many neighbours is no burden to one task.
    """
    edges = written(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = (
            both.groupBy(F.col("a").alias("u"))
            .agg(F.min("b").alias("least"))
            .select("u", F.least("u", "least").alias("m"))
        )
        large = (
            both.where("b > a")
            .join(smallest, F.col("a") == F.col("u"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .distinct()
        )
        smallest = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(smallest, F.col("a") == F.col("u")).select(
            F.explode(
                F.array(
                    F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                    F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                )
            ).alias("e")
        )
        edges = written(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
