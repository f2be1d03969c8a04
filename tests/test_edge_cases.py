"""Small made-up inputs at the edges of what the parsers, periods and writers accept."""

import json
import os

import pytest
from pyspark.sql import functions as F

from licita.functions.numbers import money, whole_number
from licita.functions.text import match_key, strip_accents
from licita.functions.timeparse import time_text, utc_time
from licita.plans.refresh import refresh_archive, write_archive
from licita.schema import PUBLISHED, SOURCE_FIELDS
from licita.sources import pages


def one(spark, value, expression):
    return spark.createDataFrame([(value,)], "c string").select(expression(F.col("c"))).first()[0]


@pytest.mark.parametrize("parse, text", [(time_text, "2025-01-01\n"), (money, "100\n"), (whole_number, "2.0\n")])
def test_text_with_a_final_newline_does_not_parse(spark, parse, text):
    assert one(spark, text, parse) is None
    assert one(spark, text.strip(), parse) is not None


def test_combining_accents_and_outer_white_space_are_ignored(spark):
    assert one(spark, "Bogotá", strip_accents) == "Bogota"
    assert one(spark, "\tBOGOTÁ \n", match_key) == "bogota"


@pytest.mark.parametrize("zone", ["UTC", "America/Bogota", "Asia/Tokyo"])
def test_utc_time_does_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for text in ("2025-01-10", "2025-01-10T00:00:00.000", "2025-01-10T00:00:00Z"):
            assert one(spark, text, lambda c: F.unix_seconds(utc_time(c))) == 1736467200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeated_records_are_equal_as_json_values(spark):
    bodies = [
        '[{"id_del_proceso":"a","geo":{"type":"Point","coordinates":[1,2]}},{"id_del_proceso":"b","n":1}]',
        '[{"geo":{"coordinates":[1,2],"type":"Point"},"id_del_proceso":"a"},{"id_del_proceso":"b","n":"1"}]',
    ]
    rows = [("2025_Q1", i, 2, i, b) for i, b in enumerate(bodies)]
    raw = spark.createDataFrame(rows, "periodo string, desplazamiento bigint, limite int, pagina_id bigint, cuerpo string")
    missing = [c for c in pages.REQUEST if c not in raw.columns]
    raw = raw.withColumns({c: F.lit("x") for c in missing}) if missing else raw
    found = pages.edge_repeats(raw).collect()
    assert [(r.id_del_proceso, r.veces, r.desplazamientos) for r in found] == [("a", 2, [0, 1])]


def test_a_new_column_survives_the_refresh(spark, scratch):
    fields = {c: F.lit(None).cast("string") for c in SOURCE_FIELDS}
    old = spark.range(3).select(F.col("id").alias("registro_id")).withColumns(fields)
    old = old.withColumn(PUBLISHED, F.lit("2025-01-10"))
    write_archive(old, f"{scratch}/a")
    new = old.withColumn(PUBLISHED, F.lit("2025-01-11")).withColumn("campo_nuevo", F.lit("x")).limit(1)
    refreshed = refresh_archive(spark, f"{scratch}/a", new, as_of="2025-01-12")
    assert sorted(r.campo_nuevo or "" for r in refreshed.collect()) == ["", "", "", "x"]


def counted_pages(url, params, attempt):
    """A source without records."""
    return 200, json.dumps([{"n": 0}] if "$select" in params else [])
