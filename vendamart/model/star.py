"""The star schema (`dw`): six dimensions and the sales fact."""

from __future__ import annotations

import dataclasses

from vendamart.functions.geo import LATITUDE_TYPE, LONGITUDE_TYPE
from vendamart.model.raw import MONEY, business_fields
from vendamart.model.spec import UTC_NOW, Field, TableSpec

CREATED = Field(
    "created_date", "timestamp_ntz", "When the row was stored, in UTC", UTC_NOW
)


def _make_dimension_spec(
    entity: str, comment: str, key: tuple[str, ...], *fields: Field
) -> TableSpec:
    surrogate_field = Field(f"{entity}_key", "bigint", "Surrogate key")
    # Cluster only the dimensions keyed by ID: they grow with the business; the others stay small.
    cluster_column = key[0] if key == (f"{entity}_id",) else None
    all_fields = (surrogate_field, *fields, CREATED)
    return TableSpec(
        "dw", f"dim_{entity}", comment, all_fields, key, clustered_by=cluster_column
    )


def _make_party_dimension_spec(role: str, comment: str) -> TableSpec:
    return _make_dimension_spec(
        role,
        comment,
        (f"{role}_id",),
        Field(f"{role}_id", "string"),
        Field(f"{role}_city", "string"),
        Field(f"{role}_state", "string"),
        Field(f"{role}_zip_code_prefix", "string", "Without leading zeros"),
        Field(f"{role}_latitude", LATITUDE_TYPE),
        Field(f"{role}_longitude", LONGITUDE_TYPE),
        Field("geography_key", "bigint", "Null for an unknown zip prefix"),
        Field("region", "string", "Of the linked geography row"),
    )


_PRODUCT_ID, _CATEGORY, *_PRODUCT_FIGURES = business_fields("products")

_DIMENSIONS = (
    _make_dimension_spec(
        "geography",
        "One point per zip prefix",
        ("zip_code_prefix",),
        Field("zip_code_prefix", "string", "Without leading zeros"),
        Field("city", "string"),
        Field("state", "string"),
        Field("latitude", LATITUDE_TYPE),
        Field("longitude", LONGITUDE_TYPE),
        Field("region", "string"),
    ),
    _make_party_dimension_spec("customer", "Valid customers, with title-cased cities"),
    _make_dimension_spec(
        "product",
        "Valid products",
        ("product_id",),
        _PRODUCT_ID,
        _CATEGORY,
        Field(
            "product_category_name_english",
            "string",
            "The translation, else the category",
        ),
        *_PRODUCT_FIGURES,
        Field("weight_category", "string"),
        Field("size_category", "string"),
    ),
    _make_party_dimension_spec("seller", "All sellers"),
    _make_dimension_spec(
        "time",
        "The days on which something was ordered",
        ("full_date",),
        Field("full_date", "date"),
        Field("day_of_week", "int", "Monday 0 to Sunday 6"),
        Field("day_name", "string"),
        Field("day_of_month", "int"),
        Field("month_num", "int"),
        Field("month_name", "string"),
        Field("quarter", "int"),
        Field("year", "int"),
        Field("is_weekend", "boolean"),
        Field("is_holiday", "boolean", "No holiday calendar is loaded", "false"),
        Field("season_brazil", "string", "Southern season, in Portuguese"),
    ),
    _make_dimension_spec(
        "payment",
        "The payment types and installment terms in use",
        ("payment_type", "payment_installments"),
        Field("payment_type", "string"),
        Field("payment_installments", "int", "Null is a term of its own"),
        Field("installment_category", "string"),
    ),
)
DIMENSIONS = {spec.name: spec for spec in _DIMENSIONS}

FACT_SALES = TableSpec(
    "dw",
    "fact_sales",
    "One row per item, payment and review of a delivered order, so a price can repeat",
    (
        Field("sales_key", "bigint", "Surrogate key"),
        Field("customer_key", "bigint"),
        Field("product_key", "bigint"),
        Field("seller_key", "bigint"),
        Field("time_key", "bigint", "The purchase day"),
        Field("payment_key", "bigint"),
        Field("order_id", "string"),
        Field("order_item_id", "int"),
        Field("payment_sequential", "int"),
        Field("review_id", "string", "Null for an order without reviews"),
        Field("price", MONEY),
        Field("freight_value", MONEY),
        Field("quantity", "int", "Each line is one unit", "1"),
        Field("payment_value", MONEY, "The whole payment, repeated on each item"),
        Field("review_score", "int"),
        Field("total_item_value", "decimal(11,2)", "Price plus freight"),
        Field("net_revenue", "decimal(11,2)", "Price minus freight"),
        Field("freight_percentage", "decimal(8,2)", "Of the price, at most 999.99"),
        Field(
            "customer_seller_distance_km", "double", "Haversine, as known at load time"
        ),
        Field(
            "is_cross_state_sale",
            "boolean",
            "The seller is not known to share the state",
        ),
        Field("shipping_type", "string", "Local or Interstate"),
        CREATED,
        Field("order_month", "date", "First day of the purchase month"),
    ),
    key=("order_id", "order_item_id", "payment_sequential", "review_id"),
    partition="order_month",
)

FACT_SALES_ITEMS = dataclasses.replace(
    FACT_SALES,
    name="fact_sales_items",
    comment="One row per sold item, with its order's first payment and latest review",
    key=("order_id", "order_item_id"),
)

STAR = {**DIMENSIONS, FACT_SALES.name: FACT_SALES}


def surrogate_key(table: str) -> str:
    """Return the surrogate key column name of a star schema table."""
    return STAR[table].fields[0].name
