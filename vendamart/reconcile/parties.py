"""Reconcile customers and sellers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.geo import STATES
from vendamart.operators.rules import (
    Rule,
    apply_rules,
    allowed_values_rule,
    row_completeness,
)
from vendamart.reconcile.geolocation import geocode_by_zip
from vendamart.reconcile.keys import deduplicate_as_valid, deduplicate_by_key

ADDRESS_COLUMNS = ("customer_city", "customer_state", "customer_zip_code_prefix")


class QualityWeights(NamedTuple):
    """Component weights for the customer data quality score, which is at most 1."""

    validity: float = 0.4
    completeness: float = 0.3
    geocoding: float = 0.3


def customer_rules() -> list[Rule]:
    """Return the customer rules: the state must exactly match one of the 27 state codes."""
    return [allowed_values_rule("customer_state", STATES, "Invalid state code")]


def validate_customers(raw: DataFrame) -> DataFrame:
    """Keep the first row per customer and apply the validation rules."""
    return apply_rules(deduplicate_by_key(raw, "customers"), customer_rules())


def reconcile_customers(raw: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Deduplicate and validate customers; geocode and score them if `points` is given."""
    customers = validate_customers(raw)
    if points is None:
        return customers
    return add_quality_scores(
        geocode_by_zip(customers, points, "customer_zip_code_prefix")
    )


def add_quality_scores(
    customers: DataFrame, weights: QualityWeights = QualityWeights()
) -> DataFrame:
    """Add address completeness and data quality scores (0 to 1) to geocoded customers."""
    completeness = row_completeness(ADDRESS_COLUMNS)
    score = (
        weights.validity * F.col("rdl_is_valid").cast("int")
        + weights.completeness * completeness
        + weights.geocoding * F.col("rdl_geocoding_confidence")
    )
    return customers.withColumns(
        {
            "rdl_address_completeness_score": completeness.cast("decimal(3,2)"),
            "rdl_data_quality_score": score.cast("decimal(3,2)"),
        }
    )


def reconcile_sellers(raw: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Keep the first row per seller, mark it valid and geocode it if `points` is given."""
    sellers = deduplicate_as_valid(raw, "sellers").withColumn(
        "rdl_active_status", F.lit("active")
    )
    return (
        sellers
        if points is None
        else geocode_by_zip(sellers, points, "seller_zip_code_prefix")
    )
