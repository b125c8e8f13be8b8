"""Reconcile geolocation points and select one representative point per zip prefix for geocoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.functions.geo import (
    LATITUDE_TYPE,
    LONGITUDE_TYPE,
    map_region,
    round_coordinate,
)
from vendamart.model.raw import SOURCES
from vendamart.operators.dedupe import dedupe_keep_first
from vendamart.operators.joins import skew_join

POINT_KEY = SOURCES["geolocation"].key
ZIP, LAT, LNG = POINT_KEY


def has_valid_location() -> Column:
    """Return a predicate matching raw rows with a non-null zip prefix and in-range coordinates."""
    return (
        F.col(ZIP).isNotNull()
        & F.col(LAT).between(-90, 90)
        & F.col(LNG).between(-180, 180)
    )


def round_points(raw: DataFrame) -> DataFrame:
    """Round coordinates to their storage precision, which is also used to compare points."""
    return raw.withColumns(
        {
            LAT: round_coordinate(F.col(LAT), LATITUDE_TYPE),
            LNG: round_coordinate(F.col(LNG), LONGITUDE_TYPE),
        }
    )


def get_valid_points(raw: DataFrame) -> DataFrame:
    """Filter to valid locations and round their coordinates, keeping duplicates."""
    return round_points(raw.filter(has_valid_location()))


def reconcile_geolocation(raw: DataFrame) -> DataFrame:
    """Deduplicate valid points, keeping the first row of each, and add the macro-region."""
    return dedupe_keep_first(get_valid_points(raw), POINT_KEY).withColumns(
        {
            "rdl_is_valid": F.lit(True),
            "rdl_is_primary": F.lit(True),
            "rdl_confidence_score": F.lit(1).cast("decimal(3,2)"),
            "rdl_region": map_region(F.col("geolocation_state")),
        }
    )


def select_zip_points(points_df: DataFrame) -> DataFrame:
    """Select the first point per zip prefix, ordered by latitude, longitude and `source_row`.

    Duplicates do not affect the result, so `points_df` need not be deduplicated first.
    """
    return dedupe_keep_first(points_df, [ZIP], [LAT, LNG, "source_row"])


def geocode_by_zip(
    df: DataFrame, zip_points_df: DataFrame, zip_column: str
) -> DataFrame:
    """Add coordinates from `select_zip_points` output, a match status and a confidence of 1 or 0."""
    lookup_df = zip_points_df.selectExpr(
        f"{ZIP} AS {zip_column}", f"{LAT} AS rdl_latitude", f"{LNG} AS rdl_longitude"
    )
    is_matched = F.col("rdl_latitude").isNotNull()
    return skew_join(df, lookup_df, zip_column, "left").withColumns(
        {
            "rdl_geocoding_status": F.when(is_matched, "matched").otherwise(
                "not_found"
            ),
            "rdl_geocoding_confidence": is_matched.cast("int").cast("decimal(3,2)"),
        }
    )
