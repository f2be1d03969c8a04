"""Records of CSV files whose values may hold line breaks, found by many tasks per file.

A line break belongs to a value when an odd number of quotes stands before it. So the quotes of each
block of a file are counted first. With the count before its block, a task tells which lines begin a
record. Records that lie in one block are put together there; the pieces of the few that cross into
another block are joined afterwards.
"""

import csv
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from licita.session import python_workers_import_package

BLOCK = ["archivo", "inicio"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("archivo"),
        F.col("_metadata.file_block_start").alias("inicio"),
    )


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """The lines of each batch in runs of one block; a block's lines come in order."""
    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts = (pc.run_end_encode(batch.column(name)) for name in BLOCK)
        ends = sorted({*files.run_ends.to_pylist(), *starts.run_ends.to_pylist()})
        for first, end in zip([0, *ends], ends):
            block = (batch.column("archivo")[first].as_py(), batch.column("inicio")[first].as_py())
            yield block, batch.column("value").slice(first, end - first)


class _Block(NamedTuple):
    """What a task must know of a block: whether it begins and ends inside a quoted value, and whether
    the file's lines end with a carriage return."""

    inside: bool
    unfinished: bool
    returns: bool


def _blocks(lines: DataFrame) -> dict[tuple[str, int], _Block]:
    """Every block of the files; one small row for each comes to the driver."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], list] = {}
        for block, values in _by_block(batches):
            quotes = np.cumsum(pc.count_substring(values, '"').to_numpy(zero_copy_only=False))
            if block not in found:
                header_end = int(np.argmax(quotes % 2 == 0))
                found[block] = [0, block[1] == 0 and values[header_end].as_py().endswith("\r")]
            found[block][0] += int(quotes[-1])
        rows = [(*block, *own) for block, own in found.items()]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
            names=[*BLOCK, "comillas", "retorno"],
        )

    counted = lines.mapInArrow(counts, "archivo string, inicio bigint, comillas bigint, retorno boolean")
    out: dict[tuple[str, int], _Block] = {}
    file, inside, returns = None, False, False
    for row in sorted(counted.collect()):
        if row["archivo"] != file:
            file, inside, returns = row["archivo"], False, row["retorno"]
        unfinished = inside ^ (row["comillas"] % 2 == 1)
        out[file, row["inicio"]] = _Block(inside, unfinished, returns)
        inside = unfinished
    return out


def _check_header(text: str, columns: list[str], file: str) -> None:
    names = next(csv.reader(text.removeprefix("\ufeff").splitlines(keepends=True)), [])
    same = len(names) == len(columns) and all(
        column.lower() in (name.lower(), f"{name}{i}".lower(), f"_c{i}")
        for i, (name, column) in enumerate(zip(names, columns))
    )
    if not same:
        raise ValueError(f"the header of {file} differs from that of the other files: {names}")


def _pieces(
    batches: Iterator[pa.RecordBatch], blocks: dict[tuple[str, int], _Block], columns: list[str]
) -> Iterator[tuple[tuple[str, int], bool, bool, pa.Array]]:
    """Texts of records without headers and empty lines: their block, whether they begin and end in it,
    and the texts."""
    now, header, inside, begins = None, False, False, True
    held: list[str] = []
    for block, values in _by_block(batches):
        returns = blocks[block].returns
        if block != now:
            if held:
                yield now, begins, False, pa.array(["\n".join(held)])
            now, held, header = block, [], block[1] == 0
            inside = blocks[block].inside
            begins = not inside
        quotes = np.cumsum(pc.count_substring(values, '"').to_numpy(zero_copy_only=False)) + inside
        closed = quotes % 2 == 0
        opens = np.concatenate([[not inside], closed[:-1]])
        inside = not closed[-1]
        alone = opens & closed
        # The header is put together like a record of several lines.
        alone[0] &= not header
        whole = []
        for i in np.flatnonzero(~alone).tolist():
            begins |= bool(opens[i])
            held.append(values[i].as_py())
            if closed[i]:
                text, held = "\n".join(held), []
                text = text.removesuffix("\r") if returns else text
                if header:
                    _check_header(text, columns, block[0])
                    header = False
                elif begins:
                    whole.append(text)
                else:
                    yield block, False, True, pa.array([text])
        found = values.filter(pa.array(alone))
        if returns:
            found = pc.replace_substring_regex(found, r"\r\z", "")
        found = pa.concat_arrays([found, pa.array(whole, found.type)])
        yield block, True, True, found.filter(pc.not_equal(found, ""))
    if held:
        yield now, begins, False, pa.array(["\n".join(held)])


def csv_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``registro``: the text of every record but the headers, which must name ``columns``. Empty lines
    between records are no records."""
    python_workers_import_package(spark)
    lines = _lines(spark, path)
    blocks = _blocks(lines)
    shared = spark.sparkContext.broadcast(blocks)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, begins, ends, texts in _pieces(batches, shared.value, columns):
            if begins and ends:
                yield pa.RecordBatch.from_arrays([texts], names=["registro"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), begins, ends, texts in _pieces(batches, shared.value, columns):
            if not (begins and ends):
                own = [pa.array([file]), pa.array([start]), pa.array([begins]), texts]
                yield pa.RecordBatch.from_arrays(own, names=[*BLOCK, "empieza", "registro"])

    records = lines.mapInArrow(whole, "registro string")
    crossed = [key for key, block in blocks.items() if block.inside or block.unfinished]
    if not crossed:
        return records
    wanted = F.broadcast(spark.createDataFrame(crossed, "archivo string, inicio bigint"))
    pieces = lines.join(wanted, BLOCK).select(lines.columns).mapInArrow(
        cut, "archivo string, inicio bigint, empieza boolean, registro string"
    )
    so_far = Window.partitionBy("archivo").orderBy("inicio", "empieza")
    in_order = F.array_sort(F.collect_list(F.struct("inicio", "empieza", "registro")))["registro"]
    joined = (
        pieces.withColumn("numero", F.count_if("empieza").over(so_far))
        .groupBy("archivo", "numero")
        .agg(F.array_join(in_order, "\n").alias("registro"))
    )
    return records.unionByName(joined.select("registro"))
