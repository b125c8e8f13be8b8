"""Brazilian states and regions, coordinates and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendamart.functions.classes import map_to_group
from vendamart.functions.numbers import decimal_from_unscaled

# Brazil's five macro-regions, mapped to their state codes.
REGIONS = {
    "Sudeste": ("SP", "RJ", "MG", "ES"),
    "Sul": ("PR", "SC", "RS"),
    "Nordeste": ("BA", "PE", "CE", "PB", "RN", "SE", "AL", "MA", "PI"),
    "Centro-Oeste": ("GO", "MT", "MS", "DF"),
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
}
STATES = tuple(sorted(state for states in REGIONS.values() for state in states))

EARTH_RADIUS_KM = 6371.0
LATITUDE_TYPE = "decimal(10,8)"
LONGITUDE_TYPE = "decimal(11,8)"


def map_region(state: Column) -> Column:
    """Map a state code to its macro-region, or `Unknown` if there is no exact match."""
    return map_to_group(state, REGIONS).otherwise("Unknown")


def round_coordinate(degrees: Column, decimal_type: str) -> Column:
    """Round a floating-point coordinate half-even to 8 places and cast it to `decimal_type`."""
    return decimal_from_unscaled(F.rint(degrees * 1e8), 11, 8).try_cast(decimal_type)


def haversine_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the great-circle distance in km between points in degrees; null if any input is null."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lng_term = F.sin(F.radians(lng_b - lng_a) / 2) ** 2
    half_chord = F.sqrt(
        lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term
    )
    # For antipodal points, rounding error can push `half_chord` above 1, where `asin` returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.lit(math.pi / 2))
