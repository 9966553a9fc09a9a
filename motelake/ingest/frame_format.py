"""Fast-path and slow-path JSON parsing of log lines, both generated from ``FRAME_FIELDS``.

Nearly all lines match the declared frame schema exactly and take the fast path, a typed ``from_json``. That
cannot distinguish null from missing or cast quoted numbers, so the few ambiguous lines take the slow path:
they are reparsed as VARIANT and validated field by field. The expressions are built as SQL strings, which
Spark processes far faster than the several hundred equivalent Column API calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.json_values import parse_json_strict
from motelake.schema import BOOLEAN, DOUBLE, FRAME_FIELDS, STRING, FrameField
from motelake.session import configure_session

BAD_JSON = "bad_json"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Maps each optional nested field's JSON path to the path that must be an object when the field is present.
_NESTED_OBJECT_PATHS = {
    "$._devLocation": "$._devLocation",
    "$.rxInfo": "$.rxInfo[0]",
    "$.rxInfo[0].location": "$.rxInfo[0].location",
    "$.txInfo": "$.txInfo",
    "$.object": "$.object",
}

_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_QUOTED_NUMBER_PATTERN = r'^" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"$'
# Input the fast path would misparse: an explicit null that must not be treated as missing, a string that
# looks like an object, and Unicode escapes that could hide either.
_AMBIGUOUS_JSON_PATTERN = r'"(_devLocation|rxInfo|location|txInfo|object|_timestamp)"\s*:\s*null|"\{|\\u00[2-7]'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
_STRING_FIELDS = tuple(field for field in FRAME_FIELDS if field.data_type == STRING)


def _struct_fields_ddl(
    parent_path: str, fields: Iterable[FrameField] = FRAME_FIELDS
) -> str:
    """Build the struct field DDL for the declared fields of the object at ``parent_path``."""
    paths_and_types = (
        (field.json_path.rpartition("."), field.data_type) for field in fields
    )
    return ", ".join(
        f"{key}: {data_type.simpleString()}"
        for (path, _, key), data_type in paths_and_types
        if path == parent_path
    )


FRAME_SCHEMA = f"""struct<
    _date: string, _timestamp: bigint, {_struct_fields_ddl("$")},
    _devLocation: struct<{_struct_fields_ddl("$._devLocation")}>,
    rxInfo: array<struct<{_struct_fields_ddl("$.rxInfo[0]")}, location: struct<{_struct_fields_ddl("$.rxInfo[0].location")}>>>,
    txInfo: struct<{_struct_fields_ddl("$.txInfo")}>,
    object: string
>"""


def trimmed_line() -> Column:
    """Return ``line`` with leading and trailing whitespace removed."""
    return F.btrim("line", F.lit(_WHITESPACE_CHARS))


def with_frame_values(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add all reading columns except ``time``, plus a nullable ``fault`` error code.

    The raw time fields, ``_date`` and ``_timestamp``, are added as JSON text; null means the field is missing.
    """
    configure_session(lines.sparkSession)
    # Append a sentinel to detect trailing content: it parses in the expected position only if nothing follows the frame.
    line_with_sentinel = F.expr(
        """concat('{"frames":[', line, ',{"_timestamp":', xxhash64(line), '}]}')"""
    )
    return (
        lines.withColumn(
            "read",
            F.from_json(
                line_with_sentinel,
                f"frames array<{FRAME_SCHEMA}>, _misfit string",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn("typed", F.expr("get(read.frames, 0)"))
        .withColumn(
            "payload",
            F.from_json(
                "typed.object",
                f"struct<{_struct_fields_ddl('$.object')}, _misfit: string>",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn("regular", _is_fast_path_safe())
        .withColumn(
            "trimmed", F.when(~F.col("regular"), F.try_validate_utf8(trimmed_line()))
        )
        .withColumn(
            "frame", F.when(~F.col("regular"), parse_json_strict(F.col("trimmed")))
        )
        .selectExpr(
            *lines.columns,
            f"if(regular, {_fast_path_values_sql()}, {_slow_path_values_sql()}) AS found",
        )
        # The generator blocks predicate pushdown; each pushed-down filter would otherwise reparse the line.
        .selectExpr(*lines.columns, "inline(array(found))")
    )


def _is_fast_path_safe() -> Column:
    """Return whether the fast path parsed the entire line unambiguously."""
    schema_checks = [
        "read._misfit IS NULL AND payload._misfit IS NULL AND typed IS NOT NULL",
        "get(read.frames, 1)._timestamp <=> xxhash64(line)",
        "typed.rxInfo IS NULL OR get(typed.rxInfo, 0) IS NOT NULL",
        "typed.object IS NULL OR startswith(typed.object, '{')",
        "typed._date IS NULL OR typed._date = '' OR contains(typed._date, 'T')",
        *(
            f"{_looks_nested_sql(_fast_path_field_sql(field))} IS NOT TRUE"
            for field in FRAME_FIELDS
            if field.data_type == STRING
        ),
        *(
            f"{_is_finite_sql(_fast_path_field_sql(field))} IS NOT FALSE"
            for field in FRAME_FIELDS
            if field.data_type == DOUBLE
        ),
        "is_valid_utf8(line)",
    ]
    # The ambiguity regex is slow, and is only needed when a field is null or empty or the line contains an escape.
    regex_prefilters = [
        *(
            f"typed.{key} IS NULL"
            for key in ("_devLocation", "txInfo", "object", "_timestamp")
        ),
        "get(typed.rxInfo, 0).location IS NULL",
        "NOT contains(typed.object, ':')",
        "contains(line, char(92))",
    ]
    return F.expr(_and_sql(schema_checks)) & ~(
        F.expr(_or_sql(regex_prefilters)) & F.col("line").rlike(_AMBIGUOUS_JSON_PATTERN)
    )


def _fast_path_values_sql() -> str:
    return _struct_sql(
        {
            "fault": "string(NULL)",
            "_date": """concat('"', typed._date, '"')""",
            "_timestamp": "string(typed._timestamp)",
            **{field.column: _fast_path_field_sql(field) for field in FRAME_FIELDS},
            "raw_object": "coalesce(typed.object, '{}')",
        }
    )


def _fast_path_field_sql(field: FrameField) -> str:
    path = field.json_path.replace("$.object.", "payload.").replace(
        "$.rxInfo[0]", "get($.rxInfo, 0)"
    )
    return path.replace("$", "typed")


def _slow_path_values_sql() -> str:
    """Build the SQL that extracts the field values and the ``fault`` error code from the ``frame`` VARIANT.

    The SQL lambdas bind intermediate results to names. They also exclude this long, rarely evaluated
    expression from codegen, where it would produce a method too large for the JVM to compile.
    """
    shape_checks = [
        _is_object_sql("$"),
        *(
            f"{_is_object_sql(object_path)} OR try_variant_get(frame, '{path}') IS NULL"
            for path, object_path in _NESTED_OBJECT_PATHS.items()
        ),
    ]
    error_code = f"""CASE WHEN frame IS NULL THEN '{BAD_JSON}'
                     WHEN NOT ({_and_sql(shape_checks)}) THEN '{BAD_SHAPE}'
                     WHEN {_or_sql(map(_is_invalid_value_sql, FRAME_FIELDS))} THEN '{BAD_VALUE}' END"""
    source_values = _struct_sql(
        {field.column: _source_text_sql(field) for field in FRAME_FIELDS}
    )
    cast_values = _struct_sql(
        {field.column: _cast_field_sql(field) for field in FRAME_FIELDS}
    )
    result = _struct_sql(
        {
            "fault": error_code,
            "_date": _json_text_sql("$._date"),
            "_timestamp": _json_text_sql("$._timestamp"),
            **{field.column: f"converted.{field.column}" for field in FRAME_FIELDS},
            "raw_object": "coalesce(spelled.object, '{}')",
        }
    )
    for name, value in (
        ("converted", cast_values),
        ("source", source_values),
        ("spelled", _string_fields_sql()),
    ):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def _string_fields_sql() -> str:
    """Build the SQL that parses string fields with the fast path's formatting. VARIANT would normalize 10.0 to 10."""
    location_ddl = (
        f"_devLocation: struct<{_struct_fields_ddl('$._devLocation', _STRING_FIELDS)}>"
    )
    fields_ddl = f"{_struct_fields_ddl('$', _STRING_FIELDS)}, {location_ddl}, rxInfo: array<string>, object: string"
    return f"from_json(trimmed, 'struct<{fields_ddl}>')"


def _source_text_sql(field: FrameField) -> str:
    if field.data_type != STRING:
        return _json_text_sql(field.json_path)
    first_reception = f"from_json(get($.rxInfo, 0), 'struct<{_struct_fields_ddl('$.rxInfo[0]', _STRING_FIELDS)}>')"
    return field.json_path.replace("$.rxInfo[0]", first_reception).replace(
        "$", "spelled"
    )


def _cast_field_sql(field: FrameField) -> str:
    """Build the SQL that casts a field's source text to its column type, yielding null for null or invalid input."""
    source = f"source.{field.column}"
    sql_type = field.data_type.simpleString()
    if field.data_type == STRING:
        return source
    if field.data_type == BOOLEAN:
        return f"CASE {source} WHEN 'true' THEN true WHEN 'false' THEN false END"
    unquoted_cast = f"try_cast({source} AS {sql_type})"
    quoted_cast = f"""try_cast(btrim({source}, '"') AS {sql_type})"""
    if field.data_type == DOUBLE:
        quoted_cast = f"if({_is_finite_sql(quoted_cast)}, {quoted_cast}, NULL)"
    else:
        unquoted_cast = (
            f"try_cast(round(try_cast({source} AS decimal(38, 18))) AS {sql_type})"
        )
    return (
        f"if({source} RLIKE '{_QUOTED_NUMBER_PATTERN}', {quoted_cast}, {unquoted_cast})"
    )


def _is_invalid_value_sql(field: FrameField) -> str:
    """Build a SQL predicate that is true when the field has a value incompatible with its column type."""
    source = f"source.{field.column}"
    if field.data_type == STRING:
        return f"""{_looks_nested_sql(source)} AND NOT startswith({_json_text_sql(field.json_path)}, '"')"""
    return f"converted.{field.column} IS NULL AND {source} <> 'null'"


def _json_text_sql(path: str) -> str:
    """Build the SQL that returns the value at ``path`` as JSON text (strings stay quoted), or null if missing."""
    return f"to_json(try_variant_get(frame, '{path}'))"


def _is_object_sql(path: str) -> str:
    return f"try_variant_get(frame, '{path}', 'struct<>') IS NOT NULL"


def _looks_nested_sql(expr: str) -> str:
    return f"(startswith({expr}, '{{') OR startswith({expr}, '['))"


def _is_finite_sql(expr: str) -> str:
    return f"(abs({expr}) < double('Infinity'))"


def _struct_sql(fields: Mapping[str, str]) -> str:
    return (
        "struct("
        + ", ".join(f"{value} AS {name}" for name, value in fields.items())
        + ")"
    )


def _and_sql(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions)


def _or_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions)
