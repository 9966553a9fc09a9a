"""Strict JSON parsing into Spark's VARIANT type, which distinguishes null from missing and 1 from "1"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON object as a map of its top-level members.
JSON_OBJECT_SCHEMA = "map<string,variant>"

# JSON type names, keyed by the first three letters of a VARIANT value's SQL type.
_JSON_TYPES = {
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def parse_json_strict(text: Column, target_type: str = "variant") -> Column:
    """Parse ``text`` as ``target_type``, returning null unless it is exactly one JSON value.

    Requires a session configured for motelake.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in
    an array with its hash appended as a sentinel, and accepted only if the second element is that sentinel.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def extract_if_valid(parsed: Column) -> Column:
        sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(parsed, "$[0]", target_type))

    return F.transform(F.array(wrapped), extract_if_valid)[0]


def json_type(value: Column) -> Column:
    """Return ``number``, ``string``, ``boolean``, ``null``, ``array`` or ``object``, or SQL null if missing."""
    type_names = F.create_map(
        *(F.lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    return F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 3))


def json_members(value: Column) -> Column:
    """Return the top-level members of a JSON object as a map, or null for any other type."""
    return F.try_variant_get(value, "$", JSON_OBJECT_SCHEMA)


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return F.to_json(value).try_cast("double")
