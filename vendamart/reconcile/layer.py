"""Build the reconciled layer as lazy DataFrames over a set of source tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vendamart.model.reconciled import RECONCILED, ZIP_POINTS
from vendamart.model.spec import conform_to_schema
from vendamart.operators.joins import union_all
from vendamart.reconcile.geolocation import (
    get_valid_points,
    reconcile_geolocation,
    select_zip_points,
)
from vendamart.reconcile.keys import deduplicate_as_valid, deduplicate_by_key
from vendamart.reconcile.orders import (
    coerce_timestamps,
    add_order_delays,
    reconcile_prepartitioned_payments,
    reconcile_order_items,
    reconcile_orders,
    reconcile_payments,
    reconcile_reviews,
    validate_orders,
)
from vendamart.reconcile.parties import (
    reconcile_customers,
    reconcile_sellers,
    validate_customers,
)
from vendamart.reconcile.products import (
    has_photos,
    reconcile_products,
    translate_category,
    validate_products,
)
from vendamart.reconcile.ranges import repartition_by_key_range
from vendamart.sources.parquet_exports import read_exports
from vendamart.tables import LazyTables, Tables

_VALIDATORS = {
    "orders": validate_orders,
    "customers": validate_customers,
    "products": validate_products,
    "geolocation": reconcile_geolocation,
}
_STANDALONE_RECONCILERS = {
    "orders": reconcile_orders,
    "order_items": reconcile_order_items,
    "payments": reconcile_payments,
    "reviews": reconcile_reviews,
    "geolocation": reconcile_geolocation,
}
_GEOCODING_RECONCILERS = {
    "customers": reconcile_customers,
    "sellers": reconcile_sellers,
}


def validate(sources: Tables) -> Tables:
    """Deduplicate and validate each source without adding derived columns."""

    def build_table(name: str) -> DataFrame:
        raw = sources[name]
        return (
            _VALIDATORS[name](raw)
            if name in _VALIDATORS
            else deduplicate_as_valid(raw, name)
        )

    return _build_lazy_layer(sources, build_table)


def reconcile(sources: Tables) -> Tables:
    """Deduplicate, validate and enrich each of the given sources.

    Lookup columns are added only if the lookup table is in `sources`; stored `zip_points` take
    precedence over the geolocation source. Lookups never affect which rows are retained or
    whether they are valid.
    """

    def build_table(name: str) -> DataFrame:
        raw = sources[name]
        if name == "products":
            return reconcile_products(raw, sources.get("category_translation"))
        if name in _GEOCODING_RECONCILERS:
            points = sources.get(ZIP_POINTS.name)
            if points is None and "geolocation" in sources:
                points = build_lookup("geolocation", sources["geolocation"])
            return _GEOCODING_RECONCILERS[name](raw, points)
        return _STANDALONE_RECONCILERS[name](raw)

    return _build_lazy_layer(sources, build_table)


def reconcile_for_storage(
    sources: Tables, row_filter: Callable[[DataFrame], DataFrame] = lambda raw: raw
) -> Tables:
    """Range-partition each source for storage, apply `row_filter` and reconcile the result.

    A source with a skewed key is deduplicated first instead, and sorted afterwards.
    """

    def build_table(name: str) -> DataFrame:
        partitioned = repartition_by_key_range(sources[name], name)
        raw = row_filter(sources[name] if partitioned is None else partitioned)
        if name == "payments" and partitioned is not None:
            return reconcile_prepartitioned_payments(raw)
        return reconcile(ChainMap({name: raw}, sources))[name]

    return _build_lazy_layer(sources, build_table)


def filter_keyed_rows(source: str, raw: DataFrame) -> DataFrame:
    """Return raw rows whose keys are a superset of the reconciled keys, without a shuffle."""
    return get_valid_points(raw) if source == "geolocation" else raw


def build_lookup(source: str, raw: DataFrame, *existing: DataFrame) -> DataFrame:
    """Merge `raw` and `existing` into a lookup table with one row per zip prefix or category."""
    if source == "geolocation":
        return select_zip_points(union_all([get_valid_points(raw), *existing]))
    return deduplicate_by_key(union_all([raw, *existing]), source)


def validate_folder(spark: SparkSession, data_dir: str, *lookups: str) -> Tables:
    """Run `validate` on a folder of Parquet exports and the named lookups."""
    return validate(read_exports(spark, data_dir, *lookups))


def reconcile_folder(spark: SparkSession, data_dir: str, *lookups: str) -> Tables:
    """Run `reconcile` on a folder of Parquet exports, enriching with the named lookups."""
    return reconcile(read_exports(spark, data_dir, *lookups))


def reconcile_trusted(sources: Tables) -> Tables:
    """Return the same rows as `reconcile`, but skip validation and mark every row valid.

    Geocoding, scores, product classes and payment totals use their schema defaults.
    """

    def enrich_table(name: str) -> DataFrame:
        partitioned = repartition_by_key_range(sources[name], name)
        raw = sources[name] if partitioned is None else partitioned
        if name == "orders":
            return deduplicate_by_key(add_order_delays(coerce_timestamps(raw)), name)
        if name == "products":
            products = deduplicate_by_key(raw, name).withColumn(
                "rdl_has_photos", has_photos()
            )
            return translate_category(products, sources["category_translation"])
        if name in ("customers", "sellers", "payments"):
            return deduplicate_by_key(raw, name)
        return _STANDALONE_RECONCILERS[name](raw)

    return _build_lazy_layer(
        sources, lambda name: conform_to_schema(enrich_table(name), RECONCILED[name])
    )


def _build_lazy_layer(
    sources: Tables, build_table: Callable[[str], DataFrame]
) -> Tables:
    return LazyTables([name for name in RECONCILED if name in sources], build_table)
