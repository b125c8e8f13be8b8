"""Entry points that train and apply each model on a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendamart.learning import freight, late_delivery, reviews, zones
from vendamart.reconcile.layer import reconcile_folder
from vendamart.sources.parquet_exports import find_extra_tables
from vendamart.star.views import DerivedStar


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each review comment, using star ratings as training labels."""
    return reviews.score_review_sentiment(reconcile_folder(spark, data_dir)["reviews"])


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review comment as delivery, quality, price, service or other."""
    labelled_df = find_extra_tables(spark, data_dir).get("labelled_comments")
    return reviews.classify_review_topics(
        reconcile_folder(spark, data_dir)["reviews"], labelled_df
    )


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's purchase-time probability of missing its estimated delivery date."""
    return late_delivery.predict_late_delivery_risk(
        reconcile_folder(spark, data_dir, "geolocation")
    )


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sold item's freight cost from its weight and shipping distance."""
    return freight.predict_freight(
        DerivedStar.from_folder(spark, data_dir, "geolocation")
    )


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer zip prefixes into twelve delivery zones."""
    star = DerivedStar.from_folder(spark, data_dir, "geolocation")
    return zones.assign_delivery_zones(star.dimension("customer"))
