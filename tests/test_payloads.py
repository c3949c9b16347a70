"""Fields of raw JSON feeds and enriched documents, against plain Python on the real tables and odd documents."""

from __future__ import annotations

import json
from collections import defaultdict
from tessera.plans import dictionary
from tessera.session import fresh_path


class Repeated(Exception):
    pass


def unique(pairs):
    if len(dict(pairs)) != len(pairs):
        raise Repeated
    return dict(pairs)


def type_of(v) -> str:
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    return names[type(v)]


def fields_of(v, path=None):
    if isinstance(v, list):
        for x in v:
            yield from fields_of(x, f"{path or ''}[]")
    elif isinstance(v, dict):
        for k, x in v.items():
            at = k if path is None else f"{path}.{k}"
            yield at, type_of(x)
            yield from fields_of(x, at)


def expected_drift(rows):
    types, counts, over = defaultdict(set), defaultdict(int), defaultdict(set)
    for source, version, text in rows:
        try:
            doc = json.loads(text, object_pairs_hook=unique)
        except (ValueError, Repeated):
            continue
        found = list(fields_of(doc)) if isinstance(doc, dict) else []
        for path, kind in found:
            types[source, version, path].add(kind)
            over[source, path] |= {kind} - {"null"}
        for path in {p for p, _ in found}:
            counts[source, version, path] += 1
    return [(*k, sorted(t), counts[k], len(over[k[0], k[2]]) > 1) for k, t in types.items()]


def test_dictionary_has_every_column(spark, root, duck):
    got = {(r.table_name, r.column_name): r for r in dictionary.warehouse_data_dictionary(spark, root).collect()}
    for name, texts in dictionary.DESCRIPTIONS.items():
        columns = [c[0] for c in duck.sql(f"DESCRIBE {name}").fetchall()]
        assert columns == list(texts)
        counts = duck.sql(f"SELECT count(*), {', '.join(f'count(*) - count({c})' for c in columns)} FROM {name}").fetchall()[0]
        for i, c in enumerate(columns):
            row = got.pop((name, c))
            assert (row.position, row.rows, row.null_rows, row.description) == (i + 1, counts[0], counts[i + 1], texts[c])
    assert not got
    assert spark.sql("DESCRIBE described_fx_rates").first()["comment"] == dictionary.DESCRIPTIONS["fx_rates"]["currency_code"]
