"""Gateway location and network connectivity analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.functions.nulls import all_not_null
from motelake.functions.numbers import six_decimals
from motelake.functions.ordering import ascending_order
from motelake.operators.components import with_connected_components
from motelake.operators.joins import sized_lookup
from motelake.operators.proximity import cluster_by_proximity
from motelake.session import checkpoint

LATITUDE = "gateway_latitude"
LONGITUDE = "gateway_longitude"


def gateway_records(readings: DataFrame) -> DataFrame:
    """Return distinct gateway ids and non-null coordinates. The other summaries accept this as ``readings``."""
    with_coordinates = readings.filter(all_not_null(LATITUDE, LONGITUDE))
    return with_coordinates.select("gateway_id", LATITUDE, LONGITUDE).distinct()


def gateway_positions(readings: DataFrame) -> DataFrame:
    """Return the gateway records sorted by id."""
    return gateway_records(readings).orderBy(
        ascending_order("gateway_id", LATITUDE, LONGITUDE)
    )


def gateway_overview(readings: DataFrame) -> DataFrame:
    """Return counts of distinct gateway records, positions and ids (including null), and the unweighted centroid."""
    return gateway_records(readings).agg(
        F.count("*").alias("gateway_records"),
        F.count_distinct(LATITUDE, LONGITUDE).alias("unique_locations"),
        F.count_distinct(F.struct("gateway_id")).alias("unique_gateways"),
        *_centroid_columns(),
    )


def gateway_centre(readings: DataFrame) -> DataFrame:
    """Return the centroid of the gateway records, without traffic weighting or spherical correction."""
    return gateway_records(readings).agg(*_centroid_columns())


def gateway_locations(readings: DataFrame) -> DataFrame:
    """Return each gateway's distinct positions as an array, and whether it has more than one.

    For mobile gateways, :func:`gateway_positions` returns the same data with one row per position.
    """
    position = F.struct(
        F.col(LATITUDE).alias("latitude"), F.col(LONGITUDE).alias("longitude")
    )
    return (
        gateway_records(readings)
        .groupBy("gateway_id")
        .agg(
            F.sort_array(F.collect_list(position)).alias("positions"),
            F.count("*").alias("location_count"),
        )
        .withColumn("multiple_locations", F.col("location_count") > 1)
        .orderBy(ascending_order("gateway_id"))
    )


def gateway_sites(readings: DataFrame) -> DataFrame:
    """Group gateway records into map markers by position, rounded to six decimal places."""
    sites = (
        gateway_records(readings)
        .groupBy(
            six_decimals(LATITUDE).alias("north"), six_decimals(LONGITUDE).alias("east")
        )
        .agg(
            F.sort_array(F.collect_list("gateway_id")).alias("named"),
            F.count("*").alias("gateway_count"),
        )
    )
    null_ids = F.array_repeat(
        F.lit(None).cast("string"),
        (F.col("gateway_count") - F.size("named")).cast("int"),
    )
    return sites.select(
        F.concat_ws(",", "north", "east").alias("location_key"),
        F.col("north").try_cast("double").alias("latitude"),
        F.col("east").try_cast("double").alias("longitude"),
        F.concat("named", null_ids).alias("gateway_ids"),
        "gateway_count",
    )


def gateway_site_clusters(readings: DataFrame, reach_m: float = 100.0) -> DataFrame:
    """Cluster reported positions into physical sites so that position noise is not mistaken for movement.

    A site is a connected component of positions linked when at most ``reach_m`` apart, identified by its
    minimum (latitude, longitude) pair.
    """
    has_valid_coordinates = F.col(LATITUDE).between(-90, 90) & F.col(LONGITUDE).between(
        -180, 180
    )
    clustered = cluster_by_proximity(
        checkpoint(gateway_records(readings.filter(has_valid_coordinates))),
        LATITUDE,
        LONGITUDE,
        reach_m,
    )
    sites = clustered.groupBy("component").agg(
        F.min(F.struct(LATITUDE, LONGITUDE)).alias("lowest"),
        F.count_distinct(LATITUDE, LONGITUDE).alias("site_positions"),
        F.count_distinct("gateway_id").alias("site_gateways"),
    )
    positions = clustered.select(LATITUDE, LONGITUDE, "component").distinct()
    return positions.join(sized_lookup(sites), "component").select(
        LATITUDE,
        LONGITUDE,
        F.col("lowest")[LATITUDE].alias("site_latitude"),
        F.col("lowest")[LONGITUDE].alias("site_longitude"),
        "site_positions",
        "site_gateways",
    )


def coverage_islands(readings: DataFrame) -> DataFrame:
    """Find the connected components of the device-gateway graph, each labelled by its minimum gateway id.

    Each device is replaced by edges from its gateways to the one with the minimum id, so the component search
    runs on a graph of gateways only.
    """
    link_cols = ("device_name", "gateway_id")
    links = checkpoint(
        readings.filter(all_not_null(*link_cols)).select(*link_cols).distinct()
    )
    min_gateway_by_device = sized_lookup(
        links.groupBy("device_name").agg(F.min("gateway_id").alias("home"))
    )
    edges = links.join(min_gateway_by_device, "device_name").select(
        F.col("gateway_id").alias("a"), F.col("home").alias("b")
    )
    devices = min_gateway_by_device.select(
        F.lit("device").alias("node_type"),
        F.col("device_name").alias("node_id"),
        "home",
    )
    gateways = (
        links.select("gateway_id")
        .distinct()
        .select(F.lit("gateway"), "gateway_id", "gateway_id")
    )
    nodes = checkpoint(
        with_connected_components(devices.union(gateways), "home", edges)
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("home").alias("island"),
        F.count_if(F.col("node_type") == "device").alias("island_devices"),
        F.count_if(F.col("node_type") == "gateway").alias("island_gateways"),
    )
    return nodes.join(sized_lookup(component_stats), "component").drop(
        "component", "home"
    )


def _centroid_columns() -> list[Column]:
    return [
        F.avg(LATITUDE).alias("center_latitude"),
        F.avg(LONGITUDE).alias("center_longitude"),
    ]
