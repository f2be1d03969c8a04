"""Exact nearest vectors by inner product with a vector-approximation file.

The index keeps, beside every vector, the cell it falls into: each dimension is cut into equal
ranges and a cell is one byte per dimension. A search scans the cells, which bound the score a
vector can reach, and reads exact vectors in the order of their bounds until no bound left can
change the best results. The answer is exact; the cells only save work.

Queries go out in blocks of bounded size. Every task searches its own rows and returns its best
few per query, so nothing is gathered but results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from licita.llm.store import written
from licita.session import python_workers_import_package

CELLS = 64
QUERIES_PER_BLOCK = 4096
ROWS_AT_ONCE = 1024
FIRST_READ = 16


def integer_vectors(df: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id, vector`` with every component x as floor(``scale`` * x). Rows without an id,
    without components or with null or non-finite components are left out."""
    usable = F.forall(
        vector,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )
    return df.where(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & usable).select(
        "vec_id",
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims), dtype=np.int64)
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def vector_file(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The written index (``vec_id, vector, cells``) and the edges of the cells per dimension."""
    dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    component = [F.coalesce(F.get("vector", F.lit(i)), F.lit(0)) for i in range(dims)]
    ends = vectors.agg(
        F.array(*[F.min(c) for c in component]), F.array(*[F.max(c) for c in component])
    ).first()
    low = np.array(ends[0] or [], dtype=float)
    width = np.maximum((np.array(ends[1] or [], dtype=float) - low) / CELLS, 1e-9)
    edges = low + np.arange(CELLS + 1)[:, None] * width

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = _matrix(batch.column("vector"), dims)
            cells = np.clip((exact - low) // width, 0, CELLS - 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in cells], pa.binary())],
                names=["vec_id", "vector", "cells"],
            )

    index = vectors.mapInArrow(approximate, "vec_id bigint, vector array<bigint>, cells binary")
    return written(index, "vector-file"), edges


class _Best:
    """The best ``k`` scores of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def search(self, ids: np.ndarray, exact: np.ndarray, bounds: np.ndarray) -> None:
        """Take in rows whose score for query q is at most ``bounds[q]``."""
        possible = bounds >= self.least[:, None]
        for q in np.flatnonzero(possible.any(axis=1)).tolist():
            rows = np.flatnonzero(possible[q])
            rows = rows[np.argsort(-bounds[q, rows], kind="stable")]
            at, step = 0, FIRST_READ
            while at < len(rows) and bounds[q, rows[at]] >= self.least[q]:
                own = rows[at : at + step]
                own = own[ids[own] != self.ids[q]]
                self._take(q, ids[own], exact[own] @ self.queries[q])
                at, step = at + step, step * 2

    def _take(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate([self.found[q][0], ids])
        scores = np.concatenate([self.found[q][1], scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[q] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[q] = scores[order[-1]]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the highest inner
    product with each of ``queries`` (both ``vec_id, vector``, whole numbers), other than rows
    with the query's own id; ties go to the smaller id. Of repeated query ids one row counts;
    repeated rows among the vectors each count."""
    spark = vectors.sparkSession
    python_workers_import_package(spark)
    index, edges = vector_file(vectors)
    dims = edges.shape[1]
    queries = written(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    blocks = -(-queries.count() // QUERIES_PER_BLOCK)
    schema = "query_id bigint, vec_id bigint, score bigint"
    results = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        asked = np.zeros((len(own), dims), dtype=np.int64)
        for i, row in enumerate(own):
            asked[i, : min(dims, len(row["vector"]))] = row["vector"][:dims]
        sent = spark.sparkContext.broadcast((np.array([r["vec_id"] for r in own]), asked))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, asked = sent.value
            best = _Best(ids, asked, k)
            up, down = np.maximum(asked, 0).astype(float), np.minimum(asked, 0).astype(float)
            each = np.arange(dims)
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(start, ROWS_AT_ONCE)
                    cells = np.frombuffer(b"".join(part.column("cells").to_pylist()), dtype=np.uint8)
                    cells = cells.reshape(-1, dims)
                    bounds = up @ edges[cells + 1, each].T + down @ edges[cells, each].T
                    # One unit more than rounding can take away.
                    best.search(
                        part.column("vec_id").to_numpy(), _matrix(part.column("vector"), dims), bounds + 1
                    )
            sizes = [len(found[0]) for found in best.found]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids, sizes)),
                        pa.array(np.concatenate([f[0] for f in best.found])),
                        pa.array(np.concatenate([f[1] for f in best.found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

        results = results.unionByName(index.mapInArrow(search, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        results.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
