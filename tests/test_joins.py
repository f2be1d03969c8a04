"""Broadcasts are allowed only for tables proven small in rows and in bytes."""

from licita.operators.joins import fits_broadcast, row_bytes


def test_row_and_byte_bounds(spark):
    # Made-up rows: 100 names of 1,000 bytes each, one null.
    rows = [("x" * 1000 if i else None, i) for i in range(100)]
    df = spark.createDataFrame(rows, "name string, n int")
    assert fits_broadcast(df, max_rows=100, max_bytes=200_000)
    assert not fits_broadcast(df, max_rows=99, max_bytes=200_000)
    assert not fits_broadcast(df, max_rows=100, max_bytes=50_000)


def test_row_bytes_counts_text_and_nested_values(spark):
    df = spark.createDataFrame([("ab", [1, 2], 7)], "s string, a array<int>, n int")
    # 16 per row, 2 for the text, 5 for "[1,2]", 8 for the integer.
    assert df.select(row_bytes(df).alias("b")).first().b == 16 + 2 + 5 + 8
