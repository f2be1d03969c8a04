"""A paged source made up for the tests: a JSON file of records, and answers that go wrong first.

The file holds ``records`` (with their ``:id``) and ``trouble``: a list of [part of a request, attempts
that fail, status, body].
"""

import json
import re

TIMES = re.compile(r"(\w+) >= '(.+?)' AND \w+ < '(.+?)'")


def serve(url: str, params: dict, attempt: int) -> tuple[int, str]:
    with open(url, encoding="utf-8") as file:
        source = json.load(file)
    asked = json.dumps(params)
    for part, attempts, status, body in source["trouble"]:
        if part in asked and attempt <= attempts:
            return status, body
    records = sorted(source["records"], key=lambda r: (r["fecha_de_publicacion_del"], r[":id"]))
    if "$where" in params:
        column, start, end = TIMES.search(params["$where"]).groups()
        records = [r for r in records if start <= r[column] < end]
    if params.get("$select", "").startswith("min("):
        days = [r["fecha_de_publicacion_del"] for r in records]
        return 200, json.dumps([{"lo": days[0], "hi": days[-1]}] if days else [{}])
    if params.get("$select", "").startswith("count("):
        return 200, json.dumps([{"n": str(len(records))}])
    first = int(params["$offset"])
    return 200, json.dumps(records[first : first + int(params["$limit"])])
