"""The reconciled data layer (`rdl`): source data deduplicated by key, validated and enriched."""

from __future__ import annotations

from vendamart.functions.geo import LATITUDE_TYPE, LONGITUDE_TYPE
from vendamart.model.raw import ORDER_TIMES, SOURCES
from vendamart.model.spec import UTC_NOW, Field, TableSpec

STATUS = "rdl_processing_status"
NEW = "new"
PROCESSED = "processed"
SOURCE_SYSTEM = "marketplace"
IS_SALE = "rdl_is_valid AND order_status <=> 'delivered' AND order_purchase_timestamp IS NOT NULL"

_SCORE_TYPE = "decimal(3,2)"
_PARSED_TYPES = {
    **dict.fromkeys(ORDER_TIMES, "timestamp_ntz"),
    "geolocation_lat": LATITUDE_TYPE,
    "geolocation_lng": LONGITUDE_TYPE,
}

AUDIT_FIELDS = (
    Field(
        "rdl_load_timestamp",
        "timestamp_ntz",
        "When the row was stored, in UTC",
        UTC_NOW,
    ),
    Field(
        "rdl_source_system", "string", "Where the row came from", f"'{SOURCE_SYSTEM}'"
    ),
    Field("rdl_is_valid", "boolean", "Only valid rows reach the star", "true"),
    Field(
        STATUS,
        "string",
        "'new' until the row is promoted, then 'processed'",
        f"'{NEW}'",
    ),
)
_ERRORS = Field(
    "rdl_validation_errors", "string", "Each broken rule, ended by '; '", "''"
)
_GEOCODING = (
    Field("rdl_latitude", LATITUDE_TYPE, "Of the zip prefix"),
    Field("rdl_longitude", LONGITUDE_TYPE, "Of the zip prefix"),
    Field(
        "rdl_geocoding_status",
        "string",
        "matched, not_found or not_geocoded",
        "'not_geocoded'",
    ),
    Field("rdl_geocoding_confidence", _SCORE_TYPE, "From 0 to 1", "0"),
)


def _parsed_fields(source: str) -> tuple[Field, ...]:
    return tuple(
        (
            Field(field.name, _PARSED_TYPES[field.name])
            if field.name in _PARSED_TYPES
            else field
        )
        for field in SOURCES[source].fields
    )


def _reconciled(name: str, comment: str, *extra_fields: Field) -> TableSpec:
    fields = (*_parsed_fields(name), *extra_fields, *AUDIT_FIELDS)
    key = SOURCES[name].key
    # Latitude is more selective: batches cover nearly all zip prefixes but share few latitudes.
    cluster_column = "geolocation_lat" if name == "geolocation" else key[0]
    return TableSpec("rdl", name, comment, fields, key, clustered_by=cluster_column)


# The defaults are the placeholder values written by a trusted load, which skips validation.
_TABLES = (
    _reconciled(
        "orders",
        "Orders with parsed times, delays and validity",
        _ERRORS,
        Field("rdl_delivery_delay_days", "int", "Delivery minus estimate, floored"),
        Field("rdl_approval_delay_hours", "int", "Approval minus purchase, rounded"),
    ),
    _reconciled(
        "customers",
        "Customers with coordinates and quality scores",
        _ERRORS,
        *_GEOCODING,
        Field(
            "rdl_address_completeness_score",
            _SCORE_TYPE,
            "Filled share of the address",
            "1",
        ),
        Field(
            "rdl_data_quality_score",
            _SCORE_TYPE,
            "Validity, completeness and geocoding",
            "1",
        ),
    ),
    _reconciled(
        "products",
        "Products with English category and classes",
        _ERRORS,
        Field(
            "rdl_category_english",
            "string",
            "The translation, else the category itself",
        ),
        Field("rdl_volume_cm3", "bigint", "Length times height times width"),
        Field("rdl_weight_category", "string", "Light to Very Heavy", "'medium'"),
        Field("rdl_size_category", "string", "Small to Large", "'medium'"),
        Field("rdl_description_quality", "string", "Short to Long", "'medium'"),
        Field(
            "rdl_has_complete_dimensions",
            "boolean",
            "All four measurements given",
            "true",
        ),
        Field("rdl_has_photos", "boolean", "At least one photo"),
        Field("rdl_category_hierarchy_1", "string", "Main category; set by enrichment"),
        Field("rdl_category_hierarchy_2", "string", "Subcategory; set by enrichment"),
    ),
    _reconciled(
        "order_items",
        "Order lines with their totals",
        Field("rdl_total_item_value", "decimal(11,2)", "Price plus freight"),
        Field(
            "rdl_freight_percentage", "decimal(8,2)", "Freight as a percentage of price"
        ),
        Field(
            "rdl_item_profit_estimate",
            "decimal(12,2)",
            "For the seller; set by enrichment",
        ),
    ),
    _reconciled(
        "payments",
        "Payments with the figures of their order",
        Field("rdl_total_order_value", "decimal(20,2)", "Sum of the order's payments"),
        Field(
            "rdl_payment_method_count",
            "int",
            "Distinct payment types of the order",
            "1",
        ),
        Field(
            "rdl_is_multi_payment", "boolean", "The order has several payments", "false"
        ),
    ),
    _reconciled(
        "reviews",
        "Reviews with comment features",
        Field("rdl_has_comment", "boolean", "The message is not null"),
        Field("rdl_comment_length", "int", "Code points of the message"),
        Field("rdl_response_time_hours", "int", "Answer minus creation, rounded"),
        Field("rdl_sentiment_score", _SCORE_TYPE, "From -1 to 1; set by enrichment"),
        Field(
            "rdl_review_category", "string", "The comment's topic; set by enrichment"
        ),
    ),
    _reconciled(
        "sellers",
        "Sellers with coordinates",
        *_GEOCODING,
        Field(
            "rdl_active_status",
            "string",
            "Enrichment may make it new or inactive",
            "'active'",
        ),
        Field("rdl_total_orders", "bigint", "Distinct orders; set by enrichment"),
        Field("rdl_total_revenue", "decimal(20,2)", "Summed prices; set by enrichment"),
        Field(
            "rdl_avg_rating", "double", "Mean rating of its orders; set by enrichment"
        ),
    ),
    _reconciled(
        "geolocation",
        "Distinct points at 8 decimal places",
        Field(
            "rdl_is_primary",
            "boolean",
            "The point may stand for its zip prefix",
            "true",
        ),
        Field("rdl_confidence_score", _SCORE_TYPE, "From 0 to 1", "1"),
        Field("rdl_region", "string", "Macro-region of the state, or Unknown"),
    ),
)
RECONCILED = {spec.name: spec for spec in _TABLES}

ZIP_POINTS = TableSpec(
    "rdl",
    "zip_points",
    "The point that stands for each zip prefix, over all deliveries",
    _parsed_fields("geolocation"),
    key=("geolocation_zip_code_prefix",),
)
TRANSLATIONS = TableSpec(
    "rdl",
    "category_translation",
    "The first translation of each category, over all deliveries",
    _parsed_fields("category_translation"),
    key=("product_category_name",),
)
# The persisted table for each lookup source, used to enrich later batches.
LOOKUP_TABLES = {"geolocation": ZIP_POINTS, "category_translation": TRANSLATIONS}
