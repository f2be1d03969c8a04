"""Best-fit packing of token sequences with large-item matching.

Texts are cut only where they exceed a sequence. Of pieces above a third of the capacity at most
two fit into one sequence, so these are matched greedily: the longest with the longest partner
that still fits. Shorter pieces then fill the gaps, always the longest that fits.

Only lengths matter to that plan, and there are at most as many as the capacity. So the plan is
made for the counts per length, a table of fixed size: each step names a filling and how many
sequences get it. The pieces of one length are numbered where they lie and look their place up
by number; no piece moves for it, and all data is packed together, however much there is.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from licita.llm.bpe import TEXTS_AT_ONCE, WordEncoder, shared_encoder
from licita.llm.store import written
from licita.session import python_workers_import_package

CAPACITY = 2048
END_ID = 0


def _checksums(ids: pa.ListArray) -> pa.Array:
    values, cuts = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.int64())


def token_pieces(
    docs: DataFrame, config: str, capacity: int = CAPACITY, as_checksums: bool = False
) -> DataFrame:
    """The pieces of every text: ``doc_id, piece, start, length``, their token ``ids`` and the
    piece's number among those of its length in its task (``task, nth``).

    With ``as_checksums`` the ids are left where they are made: in their place stands
    ``ids_crc32``, the CRC-32 of the piece's ids as little-endian 32-bit integers.
    A text (null: empty) becomes its token ids and one ``END_ID``, cut every ``capacity`` ids.
    """
    python_workers_import_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(config)
    names = ["doc_id", "piece", "start", "length", "task", "nth"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
    last, last_kind = ("ids_crc32", "bigint") if as_checksums else ("ids", "array<int>")
    end = np.array([END_ID], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(WordEncoder, shared.value)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows, every = [], []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    every += [ids, end]
                    total = len(ids) // 4 + 1
                    for piece, at in enumerate(range(0, total, capacity)):
                        length = min(capacity, total - at)
                        rows.append((doc_id, piece, at, length, task, int(seen[length])))
                        seen[length] += 1
                # Pieces follow each other, so their ids are one array cut at the lengths.
                cuts = np.cumsum([0, *[r[3] for r in rows]], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(every), dtype="<i4"))
                ids = pa.ListArray.from_arrays(pa.array(cuts), ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
                    + [_checksums(ids) if as_checksums else ids],
                    names=[*names, last],
                )

    return docs.select("doc_id", "text").mapInArrow(
        pieces,
        f"doc_id bigint, piece int, start bigint, length bigint, task bigint, nth bigint, {last} {last_kind}",
    )


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go, for ``counts[length]`` pieces and a capacity of
    ``len(counts) - 1``.

    Rows of ``length, first, each, sequence, offset``, sorted by length and first: of the pieces
    of this length, those from number ``first`` on fill places in sequences from ``sequence`` on,
    ``each`` to a sequence, beginning at ``offset``.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    used, rows, sequence = np.zeros_like(left), [], 0
    third = capacity // 3
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            break
        filling: dict[int, int] = {longest: 1}
        gap = capacity - longest
        if longest > third:
            large = np.flatnonzero(left[third + 1 : gap + 1]) + third + 1
            large = [n for n in large[::-1][:2].tolist() if left[n] > filling.get(n, 0)]
            if large:
                filling[large[0]] = filling.get(large[0], 0) + 1
                gap -= large[0]
        top = min(gap, third)
        while top > 0:
            small = np.flatnonzero(left[: top + 1])
            if not len(small):
                break
            length = int(small[-1])
            times = min(gap // length, int(left[length]) - filling.get(length, 0))
            if times > 0:
                filling[length] = filling.get(length, 0) + times
                gap -= times * length
            top = min(gap, length - 1)
        repeats = min(int(left[length]) // each for length, each in filling.items())
        offset = 0
        for length, each in filling.items():
            rows.append((length, int(used[length]), each, sequence, offset))
            used[length] += each * repeats
            left[length] -= each * repeats
            offset += each * length
        sequence += repeats
    out = np.array(rows, dtype=np.int64).reshape(-1, 5)
    return out[np.lexsort((out[:, 1], out[:, 0]))]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length, task, nth``) with the ``sequence_id`` and ``offset`` of each.

    A sequence is the ``ids`` of its pieces in the order of their offsets."""
    # Few texts at once, since every task holds a batch of them on both sides.
    pieces = written(pieces, "pieces", batch_rows=4 * TEXTS_AT_ONCE)
    # Written, so that its true size is known and the pieces stay in place while it is small.
    per_task = written(
        pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts"
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(
        "length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts))
    columns = [c for c in pieces.columns if c not in ("task", "nth")]

    def places(length: pa.Array, number: pa.Array) -> pa.Array:
        rows = plan.value
        starts = np.searchsorted(rows[:, 0], np.arange(capacity + 2))
        length, number = length.to_numpy(), number.to_numpy()
        at = np.zeros(len(length), dtype=np.int64)
        for value in np.unique(length):
            own = length == value
            firsts = rows[starts[value] : starts[value + 1], 1]
            at[own] = starts[value] + np.searchsorted(firsts, number[own], side="right") - 1
        _, first, each, sequence, offset = rows[at].T
        nth = number - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
            names=["sequence_id", "offset"],
        )

    # Only lengths and numbers go through Python; the ids stay where they are.
    place = F.arrow_udf(places, "sequence_id bigint, offset bigint")
    return (
        pieces.join(before, ["length", "task"])
        .select(*columns, place("length", F.col("nth") + F.col("before")).alias("place"))
        .select(*columns, "place.*")
    )


def with_checksums(packed: DataFrame) -> DataFrame:
    """``packed`` with ``ids_crc32`` in place of ``ids``: the CRC-32 of the piece's ids as
    little-endian 32-bit integers."""
    columns = [c for c in packed.columns if c != "ids"]

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], _checksums(batch.column("ids"))],
                names=[*columns, "ids_crc32"],
            )

    return packed.mapInArrow(checksums, packed.select(*columns).schema.add("ids_crc32", "long"))
