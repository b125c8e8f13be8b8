"""Table specs for materialized aggregates."""

from __future__ import annotations

from vendamart.functions.numbers import MONEY_TOTAL_TYPE
from vendamart.model.logs import PROCESS_LOG
from vendamart.model.spec import Field, TableSpec

GEOGRAPHIC_SALES = TableSpec(
    "dw",
    "mv_geographic_sales",
    "Sales by customer state and seller state",
    (
        Field("customer_state", "string"),
        Field("seller_state", "string"),
        Field("total_sales", "bigint", "Fact rows"),
        Field("avg_distance", "double", "Kilometres"),
        Field("cross_state_sales", "bigint"),
        Field("total_revenue", MONEY_TOTAL_TYPE),
        Field("avg_freight", "double"),
    ),
    key=("customer_state", "seller_state"),
)

CATEGORY_PERFORMANCE = TableSpec(
    "dw",
    "mv_category_performance",
    "Sales and ratings by product category",
    (
        Field("product_category_name", "string"),
        Field("product_category_name_english", "string"),
        Field("total_sales", "bigint", "Fact rows"),
        Field("total_revenue", MONEY_TOTAL_TYPE),
        Field("avg_rating", "double"),
    ),
    key=("product_category_name", "product_category_name_english"),
)

SALES_TOTALS = TableSpec(
    "dw",
    "sales_totals",
    "The sums and counts behind both sales summaries, to which a load adds its share",
    (
        *(
            Field(name, "string")
            for name in (*GEOGRAPHIC_SALES.key, *CATEGORY_PERFORMANCE.key)
        ),
        Field("total_sales", "bigint", "Fact rows"),
        Field("total_revenue", MONEY_TOTAL_TYPE),
        Field("score_sum", "bigint"),
        Field("score_count", "bigint"),
        Field("cross_state_sales", "bigint"),
        Field("distance_sum", "double", "Kilometres"),
        Field("distance_count", "bigint"),
        Field("freight_sum", MONEY_TOTAL_TYPE),
        Field("freight_count", "bigint"),
    ),
    key=(*GEOGRAPHIC_SALES.key, *CATEGORY_PERFORMANCE.key),
)

ETL_AUDIT = TableSpec(
    "dw",
    "mv_etl_audit",
    "The steps of all loads with their durations",
    (
        *(
            f
            for f in PROCESS_LOG.fields
            if f.name not in ("error_message", "process_metadata")
        ),
        Field("duration_seconds", "double"),
    ),
    key=PROCESS_LOG.key,
)

SUMMARIES = {
    spec.name: spec for spec in (GEOGRAPHIC_SALES, CATEGORY_PERFORMANCE, ETL_AUDIT)
}
