"""Zip prefix geocoding and shipping distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.operators.geometric_median import geometric_medians
from vendamart.operators.joins import skew_join
from vendamart.reconcile.geolocation import LAT, LNG, ZIP
from vendamart.star.views import Star

# Zip prefixes that differ only in their last two digits belong to the same postal sector.
SECTOR_SIZE = 100


def geocode_nearest_zip(customers: DataFrame, geography: DataFrame) -> DataFrame:
    """Geocode customers by zip prefix, falling back to the nearest known prefix in the sector.

    Ties resolve to the lower prefix. Each known prefix is exploded into the range it covers, at
    most one sector, which reduces the nearest-neighbour search to a single equi-join.
    """
    known_zips = geography.selectExpr(
        "geography_key AS used_zip",
        "latitude AS rdl_latitude",
        "longitude AS rdl_longitude",
    ).withColumns(_zip_sector_and_offset("used_zip"))
    offset = F.col("place")
    window = Window.partitionBy("sector").orderBy("place")
    start = F.coalesce(F.floor((F.lag(offset).over(window) + offset) / 2) + 1, F.lit(0))
    end = F.coalesce(
        F.floor((F.lead(offset).over(window) + offset) / 2), F.lit(SECTOR_SIZE - 1)
    )
    zip_ranges = known_zips.withColumn("served", F.sequence(start, end))
    zip_lookup = zip_ranges.withColumn("place", F.explode("served"))

    zip_col = "customer_zip_code_prefix"
    customer_zips = customers.select("customer_id", zip_col).withColumns(
        _zip_sector_and_offset(zip_col)
    )
    status = (
        F.when(F.col("used_zip") == F.col(zip_col), "matched")
        .when(F.col("used_zip").isNotNull(), "approximate")
        .otherwise("not_found")
    )
    return skew_join(customer_zips, zip_lookup, ["sector", "place"], "left").select(
        "customer_id",
        zip_col,
        "used_zip",
        status.alias("rdl_geocoding_status"),
        "rdl_latitude",
        "rdl_longitude",
    )


def _zip_sector_and_offset(zip_col: str) -> dict[str, Column]:
    floor_div_sql = f"{zip_col} div {SECTOR_SIZE} - int({zip_col} % {SECTOR_SIZE} < 0)"
    return {
        "sector": F.expr(floor_div_sql),
        "place": F.pmod(zip_col, F.lit(SECTOR_SIZE)),
    }


def compute_zip_geometric_medians(geolocation: DataFrame) -> DataFrame:
    """Compute each zip prefix's outlier-robust geometric median, treating degrees as planar."""
    points = geolocation.selectExpr(
        f"{ZIP} AS group", f"double({LAT}) AS x", f"double({LNG}) AS y"
    )
    return geometric_medians(points).withColumnsRenamed(
        {"group": "zip_code_prefix", "x": "latitude", "y": "longitude"}
    )


def customer_seller_distance(star: Star) -> DataFrame:
    """Return each sold item's haversine shipping distance, or null if a zip prefix is unknown."""
    return star.items("customer", "seller").select(
        "order_id",
        "order_item_id",
        "customer_id",
        "seller_id",
        "customer_seller_distance_km",
    )
