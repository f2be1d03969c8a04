"""Row digests tell rows apart exactly as null-safe equality on every field does."""

from itertools import product

from pyspark.sql import functions as F

from licita.functions.rows import row_digest


def test_digest_equal_exactly_when_rows_equal(spark):
    # Made-up rows: every pair of null, empty text, blanks and letters, so a value appears in
    # either field with a null or empty text in the other.
    values = [None, "", " ", "a", "a ", "ñ"]
    rows = [(i, a, b) for i, (a, b) in enumerate(product(values, values))]
    df = spark.createDataFrame(rows, "id int, x string, y string")
    digests = {r.id: r.d for r in df.select("id", row_digest(["x", "y"]).alias("d")).collect()}
    fields = {r[0]: (r[1], r[2]) for r in rows}
    for i, j in product(fields, fields):
        assert (digests[i] == digests[j]) == (fields[i] == fields[j])


def test_digest_is_32_bytes(spark):
    df = spark.createDataFrame([("x", None)], "x string, y string")
    assert df.select(F.octet_length(row_digest(["x", "y"])).alias("n")).first().n == 32
