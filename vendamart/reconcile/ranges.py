"""Range-partition raw rows by their storage clustering key.

Deduplication and sorting for storage both need all rows of a key in the same partition. Spark
recognizes that range partitioning satisfies both, so it shuffles once instead of once per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.geo import LATITUDE_TYPE, round_coordinate
from vendamart.model.reconciled import RECONCILED
from vendamart.reconcile.geolocation import has_valid_location

# Approximate skew threshold: range partitioning cannot split one key across partitions.
MAX_ROWS_PER_KEY = 100_000
_SAMPLE_FRACTION = 0.001


def repartition_by_key_range(raw: DataFrame, source: str) -> DataFrame | None:
    """Range-partition the usable rows by clustering key, or return None if the key is skewed.

    Skew is estimated from a sample, which only affects partitioning, never which rows are retained.
    """
    cluster_key = F.col(RECONCILED[source].clustered_by)
    if source == "geolocation":
        raw = raw.filter(has_valid_location())
        cluster_key = round_coordinate(cluster_key, LATITUDE_TYPE)
    sampled_keys = raw.select(cluster_key.alias("value")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    is_skewed = F.col("count") > MAX_ROWS_PER_KEY * _SAMPLE_FRACTION
    if sampled_keys.groupBy("value").count().filter(is_skewed).isEmpty():
        return raw.repartitionByRange(cluster_key)
    return None
