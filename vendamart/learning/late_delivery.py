"""Predict the risk that an order misses its estimated delivery date from purchase-time features."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.functions.geo import haversine_km
from vendamart.functions.times import timestamp_ntz_literal, seconds_between
from vendamart.learning import TRAINING_CUTOFF
from vendamart.operators.joins import skew_join
from vendamart.reconcile.orders import is_late
from vendamart.runtime import materialize, materialize_with_metrics
from vendamart.tables import Tables

# Each seller's late rate is smoothed with this many pseudo-orders at the overall late rate.
PRIOR_ORDERS = 30
REG_PARAM = 0.001


class FeatureBounds(NamedTuple):
    """Clipping bounds that keep outliers from dominating the fit.

    No orders are dropped. Distances above `longest_route_km` indicate bad coordinates and are
    treated as missing.
    """

    longest_route_km: float = 4500
    promised_days: tuple[float, float] = (1, 120)
    dispatch_days: tuple[float, float] = (0, 15)
    freight: tuple[float, float] = (5, 200)


def predict_late_delivery_risk(
    layer: Tables,
    training_cutoff: datetime = TRAINING_CUTOFF,
    feature_bounds: FeatureBounds = FeatureBounds(),
) -> DataFrame:
    """Predict each valid order's probability of late delivery with logistic regression.

    The model is trained on orders placed before `training_cutoff`. Features are the promised
    delivery days, allowed dispatch days, route, freight and the sellers' historical late rates.
    The probability defaults to 0.5 unless the training set has both late and on-time orders.
    """
    legs, class_counts = materialize_with_metrics(
        _build_shipment_legs(layer, training_cutoff, feature_bounds.longest_route_km),
        late=F.count_if(F.expr("is_training AND is_late")),
        punctual=F.count_if(F.expr("is_training AND NOT is_late")),
    )
    base_cols = ("order_id", "is_late", "is_training")
    if not (class_counts["late"] and class_counts["punctual"]):
        return (
            legs.select(*base_cols)
            .distinct()
            .withColumn("late_probability", F.lit(0.5))
        )

    late_rate = class_counts["late"] / (class_counts["late"] + class_counts["punctual"])
    leg_feature_cols = (
        "distance_km",
        "crosses",
        "dispatch_days",
        "freight",
        "record",
        "record_of_others",
    )
    orders = materialize(
        _with_seller_lateness(legs, late_rate)
        .groupBy(*base_cols, "promised_days")
        .agg(*[F.max(name).alias(name) for name in leg_feature_cols])
    )
    # Train on the leave-one-out seller late rate to avoid target leakage.
    training_df = orders.filter("is_training").select(
        array_to_vector(
            F.array(*_build_features("record_of_others", feature_bounds))
        ).alias("features"),
        F.col("is_late").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(training_df)
    features = _build_features("record", feature_bounds)
    terms = (
        float(coef) * feature for coef, feature in zip(model.coefficients, features)
    )
    probability = 1 / (1 + F.exp(-model.intercept - sum(terms)))
    return orders.select(*base_cols, probability.alias("late_probability"))


def _build_shipment_legs(
    layer: Tables, training_cutoff: datetime, max_distance_km: float
) -> DataFrame:
    """Return one row per order and seller, or a single row for an order without items."""
    purchase_ts = F.col("order_purchase_timestamp")
    estimated_date = F.col("order_estimated_delivery_date")
    orders = (
        layer["orders"]
        .filter(
            F.col("rdl_is_valid") & purchase_ts.isNotNull() & estimated_date.isNotNull()
        )
        .select(
            "order_id",
            "customer_id",
            purchase_ts,
            (seconds_between(purchase_ts, estimated_date) / 86400).alias(
                "promised_days"
            ),
            is_late().alias("is_late"),
            (
                is_late().isNotNull()
                & (purchase_ts < timestamp_ntz_literal(training_cutoff))
            ).alias("is_training"),
        )
    )
    shipments = (
        layer["order_items"]
        .groupBy("order_id", "seller_id")
        .agg(
            F.max("shipping_limit_date").alias("due"),
            F.max("freight_value").alias("freight"),
        )
    )
    legs = skew_join(
        skew_join(
            orders,
            _select_location(layer["customers"], "customer"),
            "customer_id",
            "left",
        ),
        skew_join(
            shipments, _select_location(layer["sellers"], "seller"), "seller_id", "left"
        ),
        "order_id",
        "left",
    )
    distance = haversine_km(
        legs.customer_lat, legs.customer_lng, legs.seller_lat, legs.seller_lng
    )
    return legs.select(
        "order_id",
        "seller_id",
        "is_late",
        "is_training",
        "promised_days",
        F.col("freight").cast("double"),
        F.when(distance <= max_distance_km, distance).alias("distance_km"),
        F.expr("int(customer_state <> seller_state) AS crosses"),
        (seconds_between(purchase_ts, F.col("due")) / 86400).alias("dispatch_days"),
    )


def _select_location(df: DataFrame, prefix: str) -> DataFrame:
    return df.selectExpr(
        f"{prefix}_id",
        f"{prefix}_state",
        f"double(rdl_latitude) AS {prefix}_lat",
        f"double(rdl_longitude) AS {prefix}_lng",
    )


def _with_seller_lateness(legs: DataFrame, late_rate: float) -> DataFrame:
    """Add the log ratio of each seller's smoothed training-set late rate to the overall rate."""
    training_flag = F.expr("int(is_training)")
    late_flag = F.expr("int(is_training AND is_late)")
    seller_history = legs.groupBy("seller_id").agg(
        F.sum(training_flag).alias("past"), F.sum(late_flag).alias("past_late")
    )

    def smoothed_log_ratio(late_count: Column, order_count: Column) -> Column:
        return F.log(
            (late_count / late_rate + PRIOR_ORDERS) / (order_count + PRIOR_ORDERS)
        )

    past_orders = F.col("past")
    past_late = F.col("past_late")
    return skew_join(legs, seller_history, "seller_id", "left").withColumns(
        {
            "record": smoothed_log_ratio(past_late, past_orders),
            "record_of_others": smoothed_log_ratio(
                past_late - late_flag, past_orders - training_flag
            ),
        }
    )


def _build_features(lateness_col: str, feature_bounds: FeatureBounds) -> list[Column]:
    """Build the feature columns, imputing nulls with typical values."""

    def clip(expr: str, bounds: tuple[float, float]) -> str:
        return f"least(greatest({expr}, double('{bounds[0]}')), double('{bounds[1]}'))"

    features = (
        f"ln({clip('promised_days', feature_bounds.promised_days)})",
        "sqrt(coalesce(distance_km, 0))",
        "coalesce(distance_km, 0)",
        "distance_km IS NULL",
        "coalesce(crosses, 1)",
        clip("coalesce(dispatch_days, 5)", feature_bounds.dispatch_days),
        f"ln({clip('coalesce(freight, 20)', feature_bounds.freight)})",
        f"coalesce({lateness_col}, 0)",
    )
    return [F.expr(feature).cast("double") for feature in features]
