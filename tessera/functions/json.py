"""JSON and semi-structured helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_build(*cols: str, keep_nulls: bool = True) -> Column:
    """A JSON object from columns; NULLs are written as JSON null unless ``keep_nulls`` is off."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": str(not keep_nulls).lower()})


def json_set(doc: Column, key: str, value: Column) -> Column:
    """Add or replace one key of a JSON object, keeping every other key and its JSON type."""
    m = F.from_json(doc, "map<string,variant>")
    kept = F.map_filter(m, lambda k, v: k != F.lit(key))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit(key), value.cast("variant"))))


def variant_get(doc: Column, path: str, typ: str) -> Column:
    """Typed access into schemaless JSON; malformed text or a wrong type gives NULL."""
    return F.try_variant_get(F.try_parse_json(doc), path, typ)


def json_keys(doc: Column) -> Column:
    """Top-level keys of a JSON object, NULL when the text is not an object."""
    return F.json_object_keys(doc)
