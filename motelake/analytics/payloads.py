"""Search and profile the schemaless JSON payload in ``raw_object``. Only top-level keys are considered."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from types import EllipsisType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.json_values import (
    JSON_OBJECT_SCHEMA,
    json_members,
    json_number,
    json_string,
    json_type,
    parse_json_strict,
)
from motelake.functions.nulls import all_not_null
from motelake.operators.layout import with_pushdown_barrier
from motelake.session import configure_session


@dataclass(frozen=True)
class PayloadSearch:
    """A required payload key and an optional value to match. ``None`` represents JSON null.

    Values must have the same JSON type to match: the number 1 matches 1.0, but not ``"1"`` or ``true``.
    """

    key: str
    value: str | float | bool | None | EllipsisType = ...

    def may_match(self, raw_json: Column) -> Column:
        """Build a cheap text prefilter to avoid parsing. Payloads with escapes always pass, as these can hide a match."""
        has_text_match = raw_json.contains(f'"{self.key}"')
        if isinstance(self.value, str):
            has_text_match &= raw_json.contains(f'"{self.value}"')
        elif type(self.value) is int:
            # Match the key followed by either the integer literal or any number with a fraction or exponent.
            has_text_match &= raw_json.rlike(
                rf'"{re.escape(self.key)}"\s*:\s*-?({abs(self.value)}\b|\d+[.eE])'
            )
        return has_text_match | raw_json.contains("\\")

    def matches(self, payload: Column) -> Column:
        """Build the exact match predicate for a parsed payload."""
        if self.key.isidentifier():
            member = F.try_variant_get(payload, f"$.{self.key}", "variant")
        else:
            member = F.try_element_at(json_members(payload), F.lit(self.key))
        if self.value is ...:
            return member.isNotNull()
        if self.value is None:
            return F.is_variant_null(member)
        if isinstance(self.value, bool):
            return F.to_json(member) == str(self.value).lower()
        return (
            json_string(member) if isinstance(self.value, str) else json_number(member)
        ) == self.value


def search_payload(
    readings: DataFrame, searches: Mapping[str, PayloadSearch]
) -> DataFrame:
    """Run named searches in a single scan, returning one row per match with ``search_name`` as the first column."""
    configure_session(readings.sparkSession)
    raw_json = F.col("raw_object")
    candidates = readings.filter(
        reduce(or_, (search.may_match(raw_json) for search in searches.values()))
    )
    matched_names = [
        F.when(search.matches(F.col("_payload")), name)
        for name, search in searches.items()
    ]
    return (
        candidates.withColumn(
            "_payload", with_pushdown_barrier(parse_json_strict(raw_json))
        )
        .select(
            F.explode(F.array(*matched_names)).alias("search_name"), *readings.columns
        )
        .filter(all_not_null("search_name"))
    )


def filter_payload(
    readings: DataFrame, key: str, value: str | float | bool | None | EllipsisType = ...
) -> DataFrame:
    """Return readings whose payload contains ``key``, with a matching ``value`` if one is given."""
    return search_payload(readings, {key: PayloadSearch(key, value)}).drop(
        "search_name"
    )


def payload_key_profile(readings: DataFrame) -> DataFrame:
    """Return the reading count, distinct device count and first and last timestamps per payload key and JSON type."""
    configure_session(readings.sparkSession)
    payload = parse_json_strict(F.col("raw_object"), JSON_OBJECT_SCHEMA)
    members = readings.select(
        "time", "device_name", F.explode(payload).alias("payload_key", "value")
    )
    return members.groupBy(
        "payload_key", json_type(F.col("value")).alias("value_type")
    ).agg(
        F.count("*").alias("readings"),
        F.count_distinct("device_name").alias("devices"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )
