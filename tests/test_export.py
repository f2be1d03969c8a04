"""A made-up export with everything that CSV makes hard."""

import csv
import os

import pytest

from licita.plans.export import load_export, read_export

HEADERS = ["Precio base", "registro_id", "Id del proceso", "Fecha de publicacion del", "Entidad", "Otro"]
ROWS = [
    ["007", "1", " P1 ", "2025-01-02T00:00:00.000", 'says "hi", twice', "x"],
    ["1.50", "2", "P2", "2025-05-01", "two\nlines\r\n, and a comma", ""],
    ["", "3", "P3", "junk", "Ñandú\\", "\ttab"],
    ["", "3", "P3", "junk", "Ñandú\\", "\ttab"],
]


def test_values_load_exactly_as_exported(spark, small_dir, scratch):
    os.makedirs(f"{scratch}/export")
    for i, (order, rows) in enumerate([(range(6), ROWS[:2]), (range(6), ROWS[2:])]):
        with open(f"{scratch}/export/part{i}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([[r[j] for j in order] for r in [HEADERS, *rows]])
    snapshots = spark.read.parquet(f"{small_dir}/metadatos_api.parquet")
    for _ in range(2):
        loaded = load_export(spark, f"{scratch}/export", snapshots, scratch)
        fields = ["precio_base", "registro_id", "id_del_proceso", "fecha_de_publicacion_del", "entidad", "Otro"]
        got = sorted((tuple(r) for r in loaded.select(fields).collect()), key=lambda r: r[1])
        assert got == [tuple(int(v) if i == 1 else v or None for i, v in enumerate(row)) for row in ROWS]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_many_tasks_read_one_file_with_line_breaks_in_values(spark, scratch, line_end):
    # Made up: values from one character to several blocks long, with quotes, commas and line breaks.
    rows = [[str(i), 'a "b"\n,\r\n' * (i % 7), "\n" * (i % 3) + "x"] for i in range(300)]
    rows[150][1] = 'long "\n' * 700
    with open(f"{scratch}/one.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([["id", "two\nlines", "c"], *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        loaded = read_export(spark, f"{scratch}/one.csv", {"two\nlines": "b"})
        assert loaded.columns == ["id", "b", "c"] and loaded.rdd.getNumPartitions() > 5
        got = sorted((tuple(r) for r in loaded.collect()), key=lambda r: int(r[0]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [tuple(v or None for v in row) for row in rows]
