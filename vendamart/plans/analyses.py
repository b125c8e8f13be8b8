"""Run analyses and models against a stored warehouse and save their results."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from vendamart.analytics import (
    baskets,
    catalogue,
    cube,
    customers,
    delivery,
    places,
    sellers,
)
from vendamart.learning import freight, late_delivery, reviews, zones
from vendamart.quality import crosschecks, integrity, layers
from vendamart.runtime import map_concurrently
from vendamart.star.views import Star, StoredStar
from vendamart.storage.warehouse import Warehouse
from vendamart.tables import Tables

# Each analysis takes the reconciled layer (plus any extra tables) and the star schema.
ANALYSES: dict[str, Callable[[Tables, Star], DataFrame]] = {
    "sales_hierarchy_cube": lambda _, star: cube.sales_hierarchy_cube(star),
    "fact_grain_inflation": lambda _, star: cube.fact_grain_inflation(star),
    "fact_load_losses": lambda layer, _: layers.fact_load_losses(layer),
    "orphan_rows": lambda layer, _: integrity.find_orphan_rows(layer),
    "business_rule_violations": lambda layer, _: integrity.find_business_rule_violations(
        layer
    ),
    "arrival_timeliness": lambda layer, _: crosschecks.arrival_timeliness(layer),
    "payment_reconciliation": lambda layer, _: crosschecks.payment_reconciliation(
        layer
    ),
    "delivery_performance": lambda layer, _: delivery.delivery_performance(layer),
    "delivery_quantiles": lambda layer, _: delivery.delivery_quantiles(layer),
    "delivery_zones": lambda _, star: zones.assign_delivery_zones(
        star.dimension("customer")
    ),
    "late_delivery_risk": lambda layer, _: late_delivery.predict_late_delivery_risk(
        layer
    ),
    "freight_predictions": lambda _, star: freight.predict_freight(star),
    "cohort_retention": lambda layer, star: customers.cohort_retention(
        star, layer["customers"]
    ),
    "customer_sketches": lambda _, star: customers.build_customer_sketches(star),
    "customer_seller_distance": lambda _, star: places.customer_seller_distance(star),
    "nearest_zips": lambda layer, star: places.geocode_nearest_zip(
        layer["customers"], star.dimension("geography")
    ),
    "zip_central_points": lambda layer, _: places.compute_zip_geometric_medians(
        layer["geolocation"]
    ),
    "seller_metrics": lambda layer, _: sellers.seller_metrics(layer),
    "seller_activity": lambda layer, _: sellers.seller_activity(layer),
    "product_pairs": lambda _, star: baskets.find_frequent_product_pairs(star),
    "product_families": lambda _, star: baskets.find_product_families(star),
    "frequent_category_sets": lambda _, star: baskets.find_frequent_category_sets(star),
    "category_hierarchy": lambda layer, _: catalogue.build_category_hierarchy(
        layer["products"]
    ),
    "item_profit_estimate": lambda layer, _: catalogue.item_profit_estimate(layer),
    "review_sentiment": lambda layer, _: reviews.score_review_sentiment(
        layer["reviews"]
    ),
    "review_topics": lambda layer, _: reviews.classify_review_topics(
        layer["reviews"], layer.get("labelled_comments")
    ),
}


def run_analyses(
    warehouse: Warehouse, names: Iterable[str], **extras: DataFrame
) -> Tables:
    """Run each named analysis, overwrite `analyses/<name>` and return the saved results."""
    layer = dict(warehouse.reconciled(), **extras)
    star = StoredStar(dict(warehouse.star()))

    def run_and_save(name: str) -> DataFrame:
        return warehouse.save_result("analyses", name, ANALYSES[name](layer, star))

    return map_concurrently(warehouse.spark, run_and_save, dict.fromkeys(names))
