"""Extract all gateway receptions from the raw log, since the readings table stores only the first per frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.json_values import json_number, json_string
from motelake.functions.nulls import all_not_null
from motelake.ingest.frame_format import trimmed_line
from motelake.ingest.frames import is_valid, parse_frames
from motelake.operators.layout import with_pushdown_barrier


def extract_receptions(lines: DataFrame) -> DataFrame:
    """Return one row per valid frame and distinct receiving gateway.

    ``level`` is the gateway's highest ``rssi``; the flags indicate whether it was ``listed_first``, among the
    ``strongest`` and the ``sole_receiver``. Gateways are compared within each frame's row to avoid a shuffle.
    """

    def parse_reception(entry: Column) -> Column:
        return F.struct(
            json_string(F.try_variant_get(entry, "$.gatewayID", "variant")).alias("id"),
            json_number(F.try_variant_get(entry, "$.rssi", "variant")).alias("rssi"),
        )

    parsed_entries = F.transform(
        F.try_variant_get(
            F.try_parse_json(trimmed_line()), "$.rxInfo", "array<variant>"
        ),
        parse_reception,
    )
    entries = F.col("entries")
    gateway_id = F.col("gateway_id")
    frames = (
        parse_frames(lines)
        .filter(is_valid())
        .select(with_pushdown_barrier(parsed_entries).alias("entries"))
        .withColumns(
            {
                "gateways": F.array_distinct(F.array_compact(entries["id"])),
                "best": F.array_max(
                    F.filter(entries, lambda entry: entry["id"].isNotNull())["rssi"]
                ),
            }
        )
    )
    return (
        frames.withColumn("gateway_id", F.explode_outer("gateways"))
        .filter(gateway_id.isNotNull())
        .withColumn(
            "level",
            F.array_max(
                F.filter(entries, lambda entry: entry["id"] == gateway_id)["rssi"]
            ),
        )
        .select(
            "gateway_id",
            "level",
            F.get(entries, 0)["id"].eqNullSafe(gateway_id).alias("listed_first"),
            (all_not_null("level") & (F.col("level") == F.col("best"))).alias(
                "strongest"
            ),
            (F.size("gateways") == 1).alias("sole_receiver"),
        )
    )


def gateway_reception_stats(lines: DataFrame) -> DataFrame:
    """Return each gateway's average RSSI and frame counts: total, listed first, strongest signal and sole receiver."""
    return (
        extract_receptions(lines)
        .groupBy("gateway_id")
        .agg(
            F.count("*").alias("frames_heard"),
            *(
                F.count_if(flag).alias(flag)
                for flag in ("listed_first", "strongest", "sole_receiver")
            ),
            F.avg("level").alias("avg_rssi"),
        )
    )
