"""The range-partitioned running total equals the plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from licita.operators.numbering import number_rows, running_total


def test_number_rows_matches_global_window(spark):
    # Made-up rows: repeated sort values, nulls and one large group, ordered with a tiebreak.
    rows = [(i % 7 if i % 11 else None, i, "g0" if i % 3 else "g1") for i in range(500)]
    df = spark.createDataFrame(rows, "v int, id int, g string")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = number_rows(df, order, "n", partitions=5).select("id", "n").toPandas()
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("n")).toPandas()
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, want.values))


def test_grouped_running_total_matches_window(spark):
    rows = [(i % 4 if i % 9 else 2, float(i % 5), i, "a" if i % 10 else "b") for i in range(400)]
    df = spark.createDataFrame(rows, "v int, w double, id int, g string")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = running_total(df, order, F.col("w"), "c", ["g"], partitions=6).select("id", "c")
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("w").over(w).alias("c"))
    assert sorted(map(tuple, got.toPandas().values)) == sorted(map(tuple, want.toPandas().values))


def test_empty_input(spark):
    df = spark.createDataFrame([], "v int")
    assert number_rows(df, [F.col("v").asc()], "n").count() == 0
