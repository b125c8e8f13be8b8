"""Build the six dimension tables.

Surrogate keys are derived from each row, so they need no global sequence and are stable across
loads. The large dimensions avoid hash keys because 64-bit hashes collide at a few billion rows.

- customer, product, seller: the `source_row` of the reconciled row
- geography: the zip prefix as a number
- time: the date as yyyymmdd
- payment: a hash of type and installments, which have only a few dozen combinations
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.functions.calendar import calendar_attributes
from vendamart.functions.commerce import installment_category
from vendamart.functions.geo import map_region
from vendamart.functions.text import title_case
from vendamart.model.star import DIMENSIONS
from vendamart.operators.joins import skew_join
from vendamart.reconcile.geolocation import LAT, LNG, ZIP
from vendamart.tables import LazyTables, Tables

# The reconciled source table for each dimension.
DIMENSION_SOURCES = {
    "dim_geography": "geolocation",
    "dim_customer": "customers",
    "dim_product": "products",
    "dim_seller": "sellers",
    "dim_time": "orders",
    "dim_payment": "payments",
}
# The reconciled table that references each dimension's natural key.
DIMENSION_REFERENCED_BY = {
    "dim_customer": "orders",
    "dim_product": "order_items",
    "dim_seller": "order_items",
    "dim_payment": "payments",
}
KEYED_BY_SOURCE_ROW = ("customers", "products", "sellers")


def dimensions(layer: Tables, geography: DataFrame | None = None) -> Tables:
    """Lazily build the dimensions from a reconciled layer, keyed by table name.

    Customers and sellers are joined to `geography`; without it they have no coordinates.
    """
    builders = {
        "dim_customer": lambda: dim_customer(layer["customers"], geography),
        "dim_product": lambda: dim_product(layer["products"]),
        "dim_seller": lambda: dim_seller(layer["sellers"], geography),
        "dim_time": lambda: dim_time(layer["orders"]),
        "dim_payment": lambda: dim_payment(layer["payments"]),
    }
    return LazyTables(builders, lambda name: builders[name]())


def dim_geography(zip_points: DataFrame) -> DataFrame:
    """Build the geography dimension, with one row per point from `select_zip_points`."""
    locations = zip_points.selectExpr(
        f"{ZIP} AS geography_key",
        f"CAST({ZIP} AS string) AS zip_code_prefix",
        "geolocation_city AS city",
        "geolocation_state AS state",
        f"{LAT} AS latitude",
        f"{LNG} AS longitude",
    )
    return locations.withColumn("region", map_region(F.col("state")))


def dim_customer(customers: DataFrame, geography: DataFrame | None = None) -> DataFrame:
    """Build the customer dimension from valid customers, normalizing city and state."""
    normalized = normalize_place_names(
        _select_valid_parties(customers, "customer"), "customer"
    )
    return attach_geography_key(normalized, geography, "customer")


def dim_seller(sellers: DataFrame, geography: DataFrame | None = None) -> DataFrame:
    """Build the seller dimension, keeping city and state as exported."""
    return attach_geography_key(
        _select_valid_parties(sellers, "seller"), geography, "seller"
    )


def _select_valid_parties(df: DataFrame, role: str) -> DataFrame:
    return df.filter("rdl_is_valid").selectExpr(
        f"source_row AS {role}_key",
        f"{role}_id",
        f"{role}_city",
        f"{role}_state",
        f"{role}_zip_code_prefix",
    )


def normalize_place_names(df: DataFrame, role: str) -> DataFrame:
    """Title-case the city and upper-case the state of a customer or seller."""
    city, state = f"{role}_city", f"{role}_state"
    return df.withColumns({city: title_case(F.col(city)), state: F.upper(state)})


def attach_geography_key(
    df: DataFrame, geography: DataFrame | None, role: str
) -> DataFrame:
    """Add the geography key, coordinates and region, if known, and cast the zip prefix to string."""
    zip_column = f"{role}_zip_code_prefix"
    if geography is not None:
        zip_lookup = geography.selectExpr(
            f"geography_key AS {zip_column}",
            f"latitude AS {role}_latitude",
            f"longitude AS {role}_longitude",
            "geography_key",
            "region",
        )
        df = skew_join(df, zip_lookup, zip_column, "left")
    return df.withColumn(zip_column, F.col(zip_column).cast("string"))


def dim_product(products: DataFrame) -> DataFrame:
    """Build the dimension of valid products, with English category and weight and size classes."""
    renamed = products.filter("rdl_is_valid").withColumnsRenamed(
        {
            "source_row": "product_key",
            "rdl_category_english": "product_category_name_english",
            "rdl_weight_category": "weight_category",
            "rdl_size_category": "size_category",
        }
    )
    available_columns = set(renamed.columns)
    return renamed.selectExpr(
        *[c for c in DIMENSIONS["dim_product"].columns if c in available_columns]
    )


def dim_time(orders: DataFrame) -> DataFrame:
    """Build the time dimension, with one row per purchase date of any order, valid or not."""
    dates = orders.selectExpr(
        "CAST(order_purchase_timestamp AS date) AS full_date"
    ).dropna()
    key = F.expr("year(full_date) * 10000L + month(full_date) * 100 + day(full_date)")
    return dates.distinct().withColumns(
        {"time_key": key, **calendar_attributes(F.col("full_date"))}
    )


def dim_payment(payments: DataFrame) -> DataFrame:
    """Build the payment dimension, with one row per distinct type and installment count."""
    natural_key = DIMENSIONS["dim_payment"].key
    payment_terms = (
        payments.filter("payment_type IS NOT NULL").select(*natural_key).distinct()
    )
    return payment_terms.withColumns(
        {
            "payment_key": F.xxhash64(*natural_key),
            "installment_category": installment_category(F.col("payment_installments")),
        }
    )
