"""The dictionary against a plain count of every column."""

import json
import re
from collections import Counter

from licita.plans.dictionary import data_dictionary
from licita.schema import SOURCE_FIELDS


def test_dictionary_equals_plain_counts(spark, sf_dir, scratch, duck):
    got = {r.campo: r for r in data_dictionary(spark, sf_dir, scratch).collect()}
    snapshot = duck.execute("SELECT cuerpo FROM metadatos_api ORDER BY consultado_en DESC, captura_id DESC").fetchone()
    declared = {}
    for column in json.loads(snapshot[0])["columns"]:
        declared.setdefault(column["fieldName"], column)
    assert got.keys() == declared.keys() | set(SOURCE_FIELDS)
    rows = duck.execute("SELECT * FROM publicaciones").fetchdf()
    for field, row in got.items():
        entry = declared.get(field, {})
        assert (row.nombre, row.tipo, row.descripcion) == tuple(
            entry.get(k) for k in ("name", "dataTypeName", "description")
        )
        if field not in rows:
            assert (row.llenos, row.distintos, row.frecuente, row.invalidos) == (None,) * 4
            continue
        values = Counter(v for v in rows[field] if isinstance(v, str))
        assert row.llenos == sum(n for v, n in values.items() if v.strip())
        assert row.distintos == len(values)
        assert row.frecuente == min(values, key=lambda v: (-values[v], v.encode()), default=None)
        if row.tipo == "number":
            assert row.invalidos == sum(n for v, n in values.items() if not re.fullmatch(r"-?\d+(\.\d+)?", v))
        elif row.tipo == "text":
            assert row.invalidos == 0
    assert any(r.tipo == "calendar_date" and r.invalidos > 0 for r in got.values())
