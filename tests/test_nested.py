"""Comparing nested values by content, on made-up records."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from licita.functions.nested import comparable
from licita.operators.audit import differing_columns
from licita.plans import ingest


def canonical(value):
    """Equal for equal JSON contents; numbers by value, but apart from booleans."""
    if isinstance(value, dict):
        return ("object", frozenset((k, canonical(v)) for k, v in value.items()))
    if isinstance(value, list):
        return ("list", tuple(map(canonical, value)))
    return (type(value).__name__ if isinstance(value, (str, bool)) else "number", value)


VALUES = [
    '{"a":1,"b":[1,2]}', '{"b":[1.0,2],"a":1e0}', '{"a":1,"b":[2,1]}', '{"a":1}', '{"a":1,"b":null}',
    '{"a":{"x":0.0001,"y":"1.0"}}', '{"a":{"y":"1.0","x":1e-4}}', '{"a":{"y":"1","x":1e-4}}', '"1.0"', "1.0", "1",
    "100", "1e2", "true", '"a \\" 1.0"', '"a \\" 1"', "-0.50", "-0.5", "[]", "{}",
]


def test_variants_are_equal_exactly_when_their_contents_are(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "i int, v string")
    parsed = rows.withColumn("p", F.parse_json("v"))
    texts = dict(parsed.select("i", comparable(F.col("p"), parsed.schema["p"].dataType)).collect())
    for i, a in enumerate(VALUES):
        for j, b in enumerate(VALUES):
            assert (texts[i] == texts[j]) == (canonical(json.loads(a)) == canonical(json.loads(b))), (a, b)


def test_long_texts_are_compared_whole(spark):
    text = F.concat(F.lit('"'), F.repeat(F.lit('1.0 \\" '), F.lit(200_000)), F.col("id"), F.lit('"'))
    rows = spark.range(2).select(F.parse_json(text).alias("v"))
    texts = [r[0] for r in rows.select(comparable(F.col("v"), rows.schema["v"].dataType)).collect()]
    assert [len(t) for t in texts] == [1_400_003] * 2 and texts[0] != texts[1]


def test_differing_columns_take_nested_columns(spark):
    rows = spark.sql("""
        SELECT * FROM VALUES
          ('k', named_struct('x', 1, 'y', array(1, 2)), map('a', 1, 'b', 2), array('p')),
          ('k', named_struct('x', 1, 'y', array(1, 2)), map('b', 2, 'a', 1), array('q')) AS t(k, s, m, l)""")
    found = differing_columns(rows, ["k"], ["s", "m", "l"]).first()
    assert (found.filas, found.columnas) == (2, ["l"])


def test_field_differences_equal_a_plain_comparison(spark, sf_dir):
    pages = spark.read.parquet(f"{sf_dir}/paginas_api.parquet").where("estado_http = 200").toPandas()
    best = pages.sort_values(["intento", "pagina_id"], ascending=[False, True]).drop_duplicates(
        ["periodo", "desplazamiento"]
    )
    records = defaultdict(list)
    for body in best.cuerpo:
        for record in json.loads(body):
            key = record.get("id_del_proceso"), record.get("id_adjudicacion")
            if None not in key:
                records[key].append(record)
    want = {}
    for key, found in records.items():
        if len(found) > 1:
            names = {k for r in found for k in r} - {"id_del_proceso", "id_adjudicacion"}
            values = {k: {canonical(r[k]) for r in found if r.get(k) is not None} for k in names}
            want[key] = (len(found), sorted(k for k, v in values.items() if len(v) > 1))
    got = ingest.nested_field_differences(spark, sf_dir).collect()
    assert {(r.id_del_proceso, r.id_adjudicacion): (r.registros, r.campos) for r in got} == want
    assert len(got) == len(want) > 0
