"""Usable positions for reports whose coordinates are missing, zero or exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.geo import haversine_m
from roadlens.functions.text import strip_outer
from roadlens.plans.context import Inputs
from roadlens.session import settle

MAP_CENTRE = (49.8397, 24.0297)
REACH_M = 50_000.0  # positions farther from the map centre are mistakes
ADDRESS = ["settlement", "streetType", "streetName", "houseNumber"]


def is_usable(latitude: Column, longitude: Column) -> Column:
    """Whether a pair is a valid position near the map centre; false for null and NaN."""
    valid = latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0)
    near = haversine_m(latitude, longitude, F.lit(MAP_CENTRE[0]), F.lit(MAP_CENTRE[1])) <= REACH_M
    return F.coalesce(valid & near, F.lit(False))


def _address() -> Column:
    """One text for a full address, whatever its case and outer white space; null if a part is missing."""
    parts = [F.lower(strip_outer(F.col(c))) for c in ADDRESS]
    full = F.lit(True)
    for part in parts:
        full = full & F.coalesce(part != "", F.lit(False))
    return F.when(full, F.concat_ws("\n", *parts))


def repair_positions(reports: DataFrame) -> DataFrame:
    """Every report with its own position, the exchanged one, or the mean position of its address.

    Returns report_id, latitude, longitude and source: 'given', 'swapped',
    'address', or 'none' with a null position.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    own = F.when(is_usable(lat, lon), F.lit("given")).when(is_usable(lon, lat), F.lit("swapped"))
    known = settle(reports.select("report_id", "latitude", "longitude", own.alias("source"), _address().alias("address")).select(
        "report_id", "source", "address",
        F.when(F.col("source") == "given", lat).when(F.col("source") == "swapped", lon).alias("latitude"),
        F.when(F.col("source") == "given", lon).when(F.col("source") == "swapped", lat).alias("longitude"),
    ), "positions")
    placed = F.col("source").isNotNull()
    means = known.where(placed & F.col("address").isNotNull()).groupBy("address").agg(
        F.avg("latitude").alias("mean_lat"), F.avg("longitude").alias("mean_lon"))
    # Reports that need no address get a key of their own, so they spread over all tasks.
    sought = F.when(~placed, F.col("address"))
    keyed = known.withColumn("address", F.coalesce(sought, F.col("report_id").cast("string")))
    found = F.col("mean_lat").isNotNull()
    return keyed.join(means, "address", "left").select(
        "report_id", F.coalesce("latitude", "mean_lat").alias("latitude"), F.coalesce("longitude", "mean_lon").alias("longitude"),
        F.coalesce("source", F.when(found, F.lit("address")), F.lit("none")).alias("source"),
    )


def repaired_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A usable position for every current report that has, or shares, one."""
    return repair_positions(Inputs(spark, data_dir).latest)
