"""Raw schemas for the nine marketplace exports. All business columns are nullable."""

from __future__ import annotations

from vendamart.model.spec import Field, TableSpec

MONEY = "decimal(10,2)"

SOURCE_ROW = Field(
    "source_row",
    "bigint",
    "Position in export order, unique over all deliveries of the source",
)
LANDED_AT = Field(
    "landed_at", "timestamp_ntz", "When the file with this record arrived"
)

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_MEASUREMENTS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def _make_source_spec(
    name: str, comment: str, key: tuple[str, ...], *fields: Field
) -> TableSpec:
    return TableSpec("raw", name, comment, (SOURCE_ROW, *fields, LANDED_AT), key)


_SOURCE_SPECS = (
    _make_source_spec(
        "orders",
        "One row per exported order",
        ("order_id",),
        Field("order_id", "string"),
        Field("customer_id", "string"),
        Field("order_status", "string"),
        *(
            Field(name, "string", "Text, meant to be yyyy-MM-dd HH:mm:ss")
            for name in ORDER_TIMES
        ),
    ),
    _make_source_spec(
        "customers",
        "One row per customer account",
        ("customer_id",),
        Field("customer_id", "string"),
        Field(
            "customer_unique_id", "string", "The person, who may hold several accounts"
        ),
        Field("customer_zip_code_prefix", "bigint"),
        Field("customer_city", "string"),
        Field("customer_state", "string"),
    ),
    _make_source_spec(
        "products",
        "One row per product",
        ("product_id",),
        Field("product_id", "string"),
        Field("product_category_name", "string", "In Portuguese"),
        Field("product_name_lenght", "int", "Characters; the export spells it so"),
        Field(
            "product_description_lenght", "int", "Characters; the export spells it so"
        ),
        Field("product_photos_qty", "int"),
        *(Field(name, "int") for name in PRODUCT_MEASUREMENTS),
    ),
    _make_source_spec(
        "order_items",
        "One row per unit sold",
        ("order_id", "order_item_id"),
        Field("order_id", "string"),
        Field("order_item_id", "int", "Line number within the order"),
        Field("product_id", "string"),
        Field("seller_id", "string"),
        Field("shipping_limit_date", "timestamp_ntz", "The seller's deadline"),
        Field("price", MONEY),
        Field("freight_value", MONEY),
    ),
    _make_source_spec(
        "payments",
        "One row per payment",
        ("order_id", "payment_sequential"),
        Field("order_id", "string"),
        Field("payment_sequential", "int", "Payment number within the order"),
        Field("payment_type", "string"),
        Field("payment_installments", "int"),
        Field("payment_value", MONEY),
    ),
    _make_source_spec(
        "reviews",
        "One row per customer review",
        ("review_id",),
        Field("review_id", "string"),
        Field("order_id", "string"),
        Field("review_score", "int", "Stars, meant to be 1 to 5"),
        Field("review_comment_title", "string"),
        Field("review_comment_message", "string"),
        Field("review_creation_date", "timestamp_ntz", "When the customer was asked"),
        Field("review_answer_timestamp", "timestamp_ntz"),
    ),
    _make_source_spec(
        "sellers",
        "One row per seller",
        ("seller_id",),
        Field("seller_id", "string"),
        Field("seller_zip_code_prefix", "bigint"),
        Field("seller_city", "string"),
        Field("seller_state", "string"),
    ),
    _make_source_spec(
        "geolocation",
        "One row per located address",
        ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
        Field("geolocation_zip_code_prefix", "bigint"),
        Field("geolocation_lat", "double"),
        Field("geolocation_lng", "double"),
        Field("geolocation_city", "string"),
        Field("geolocation_state", "string"),
    ),
    _make_source_spec(
        "category_translation",
        "The English name of each product category",
        ("product_category_name",),
        Field("product_category_name", "string"),
        Field("product_category_name_english", "string"),
    ),
)
SOURCES = {spec.name: spec for spec in _SOURCE_SPECS}

# Maps each table to the lookup source used to enrich it.
LOOKUP_BY_SOURCE = {
    "customers": "geolocation",
    "products": "category_translation",
    "sellers": "geolocation",
}
LOOKUPS = ("geolocation", "category_translation")
BUSINESS_TABLES = tuple(name for name in SOURCES if name not in LOOKUPS)
ORDER_CHILDREN = ("order_items", "payments", "reviews")


def business_fields(source: str) -> tuple[Field, ...]:
    """Return a source's fields, excluding the two ingestion metadata fields."""
    return tuple(
        field
        for field in SOURCES[source].fields
        if field not in (SOURCE_ROW, LANDED_AT)
    )


def business_columns(source: str) -> list[str]:
    """Return the column names of a source's `business_fields`."""
    return [field.name for field in business_fields(source)]
