"""Linear regression of item freight cost on weight and shipping distance."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.learning import TRAINING_CUTOFF
from vendamart.runtime import materialize
from vendamart.star.views import Star

FEATURES = ("product_weight_g", "customer_seller_distance_km")


def predict_freight(
    star: Star, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Fit a least-squares model and predict freight for sold items with a weight and distance."""
    is_training = F.col("freight_value").isNotNull() & (
        F.col("order_date") < training_cutoff.date()
    )
    items = materialize(
        star.items("product", "time")
        .dropna(subset=FEATURES)
        .select(
            "order_id",
            "order_item_id",
            "freight_value",
            is_training.alias("is_training"),
            *FEATURES,
        )
    )
    prediction = _fit_least_squares(items.filter("is_training"), "freight_value")
    return items.withColumn("predicted_freight", prediction).drop(*FEATURES)


def _fit_least_squares(training_df: DataFrame, label_col: str) -> Column:
    """Fit a linear model with a single aggregation and return its prediction expression."""
    columns = (*FEATURES, label_col)
    moments = training_df.agg(
        F.array(*[F.avg(F.col(name).cast("double")) for name in columns]),
        F.array(*[F.array(*[F.covar_pop(a, b) for b in columns]) for a in FEATURES]),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in moments
    )
    coefficients = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1])[0]
    intercept = float(means[-1] - coefficients @ means[:-1])
    return intercept + sum(
        float(coef) * F.col(name) for coef, name in zip(coefficients, FEATURES)
    )
