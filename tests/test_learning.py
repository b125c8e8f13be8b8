"""Tests for model invariants and performance on holdout data. Review comments are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.support import make_df, rows_of, run_sql, make_source_dfs, source
from vendamart.definitions import build_definition_sql
from vendamart.learning import late_delivery, queries, reviews, zones
from vendamart.reconcile.layer import reconcile
from vendamart.sources.parquet_exports import find_extra_tables


def compute_auc(positive_scores: list, negative_scores: list) -> float:
    diffs = np.subtract.outer(
        np.array(positive_scores, dtype=float), np.array(negative_scores, dtype=float)
    )
    return (diffs > 0).mean() + (diffs == 0).mean() / 2


def make_reviews_df(spark, *scored_messages):
    rows = [
        {
            "review_id": f"r{i}",
            "review_score": score,
            "review_comment_message": message,
            "review_creation_date": datetime(2017, 1, 1),
        }
        for i, (score, message) in enumerate(scored_messages)
    ]
    return source(spark, "reviews", *rows)


def collect_by_review_id(df, column: str) -> list:
    return [row[0] for row in rows_of(df.orderBy("review_id"), column)]


def test_sentiment_meets_auc_threshold_on_holdout(spark, sample_dir):
    holdout_df = queries.review_sentiment(spark, sample_dir).filter("NOT is_training")
    scored_rows = rows_of(holdout_df, "review_score", "rdl_sentiment_score")
    positive_scores = [sentiment for stars, sentiment in scored_rows if stars in (4, 5)]
    negative_scores = [sentiment for stars, sentiment in scored_rows if stars in (1, 2)]
    assert compute_auc(positive_scores, negative_scores) >= 0.8


def test_sentiment_ignores_case_and_does_not_truncate_long_messages(spark):
    reviews_df = make_reviews_df(
        spark,
        (5, "ótimo"),
        (1, "péssimo"),
        (None, "ÓTIMO"),
        (3, "lá " * 20_000 + "péssimo"),
        (10, " "),
    )
    scored_df = reviews.score_review_sentiment(reviews_df)
    positive, negative, uppercase, long, blank = collect_by_review_id(
        scored_df, "rdl_sentiment_score"
    )
    assert negative < blank == 0 < positive
    assert (uppercase, long) == (positive, negative)


def test_sentiment_is_zero_without_both_classes(spark):
    scored_df = reviews.score_review_sentiment(
        make_reviews_df(spark, (5, "ótimo"), (3, "péssimo"))
    )
    assert collect_by_review_id(scored_df, "rdl_sentiment_score") == [0, 0]


def test_assigns_most_frequently_mentioned_topic(spark):
    expected_topics = {
        "A ENTREGA atrasou, mas o tecido é bom": "delivery",
        "o preço não compensa": "price",
        "material frágil": "quality",
        "nada " * 20_000 + "a loja nunca respondeu": "service",
        "comprei para o sítio": "other",
        "": "other",
    }
    classified_df = reviews.classify_review_topics(
        make_reviews_df(spark, *[(3, message) for message in (*expected_topics, None)])
    )
    assert collect_by_review_id(classified_df, "rdl_review_category") == list(
        expected_topics.values()
    )


def test_topic_classifier_outperforms_stem_baseline_on_holdout(spark, sample_dir):
    labelled_df = find_extra_tables(spark, sample_dir)["labelled_comments"]
    holdout_df = labelled_df.filter("labelled_at >= '2018-07-01'").selectExpr(
        "comment_id AS review_id",
        "lower(trim(topic)) AS order_id",
        "NULL AS review_score",
        "comment_text AS review_comment_message",
    )

    def compute_accuracy(training_df) -> float:
        classified_df = reviews.classify_review_topics(holdout_df, training_df)
        return classified_df.selectExpr(
            "avg(int(rdl_review_category = order_id))"
        ).first()[0]

    model_accuracy = compute_accuracy(labelled_df.filter("labelled_at < '2018-07-01'"))
    baseline_accuracy = compute_accuracy(None)
    assert model_accuracy > max(baseline_accuracy, 0.75), (
        model_accuracy,
        baseline_accuracy,
    )
    assert compute_accuracy(labelled_df.limit(0)) == baseline_accuracy


def test_late_delivery_risk_meets_auc_threshold_on_holdout(spark, sample_dir):
    holdout_df = queries.late_delivery_risk(spark, sample_dir).filter("NOT is_training")
    scored_rows = rows_of(holdout_df, "is_late", "late_probability")
    late_scores = [risk for is_late, risk in scored_rows if is_late is True]
    on_time_scores = [risk for is_late, risk in scored_rows if is_late is False]
    assert compute_auc(late_scores, on_time_scores) >= 0.65


def test_every_eligible_order_gets_risk_score_despite_missing_features(spark, odd_dir):
    _, orders = run_sql(
        odd_dir,
        f"""SELECT order_id FROM ({build_definition_sql("reconcile_orders")}) WHERE rdl_is_valid
        AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL""",
    )
    risk_df = queries.late_delivery_risk(spark, odd_dir).filter(
        "late_probability BETWEEN 0 AND 1"
    )
    assert sorted(rows_of(risk_df, "order_id")) == sorted(orders)


def test_risk_defaults_to_half_without_both_classes(spark):
    order = {"order_estimated_delivery_date": "2017-03-09 00:00:00"}
    layer = reconcile(make_source_dfs(spark, orders=[order]))
    assert rows_of(late_delivery.predict_late_delivery_risk(layer)) == [
        ("o1", None, False, 0.5)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_freight_predictions_match_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, items = run_sql(
        data_dir,
        f"""SELECT order_id, order_item_id, product_weight_g, customer_seller_distance_km AS km,
            freight_value::DOUBLE, freight_value IS NOT NULL AND order_date < '2018-07-01'
        FROM ({build_definition_sql("fact_sales_item_grain")})
        JOIN ({build_definition_sql("customer_seller_distance")}) USING (order_id, order_item_id)
        JOIN ({build_definition_sql("dim_product")}) USING (product_id)
        WHERE km IS NOT NULL AND product_weight_g IS NOT NULL""",
    )
    features = np.array([(1, item[2], item[3]) for item in items])
    is_training = np.array([item[5] for item in items])
    coefficients = np.linalg.lstsq(
        features[is_training], [item[4] for item in items if item[5]]
    )[0]
    expected = {item[:2]: value for item, value in zip(items, features @ coefficients)}
    actual = rows_of(queries.freight_cost_model(spark, data_dir))
    assert {row[:2]: row[4] for row in actual} == pytest.approx(expected, rel=1e-7)


def test_zone_clusters_are_non_empty_compact_and_converged(spark, sample_dir):
    assignments = np.array(
        [row[1:] for row in rows_of(queries.delivery_zones(spark, sample_dir))], float
    )
    points = assignments[:, :2]
    weights = assignments[:, 2]
    zone_ids = assignments[:, 3]
    centroids = assignments[:, 4:]
    assert set(zone_ids) == set(range(12))
    sq_dist_to_assigned = ((points - centroids) ** 2).sum(axis=1)
    sq_dist_to_all = ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2)
    assert sq_dist_to_assigned == pytest.approx(sq_dist_to_all.min(axis=1))
    for zone_id in range(12):
        in_zone = zone_ids == zone_id
        mean = np.average(points[in_zone], axis=0, weights=weights[in_zone])
        assert np.linalg.norm(mean - centroids[in_zone][0]) <= 0.05
    sq_dist_to_global_mean = (
        (points - np.average(points, axis=0, weights=weights)) ** 2
    ).sum(axis=1)
    assert weights @ sq_dist_to_assigned <= 0.18 * (weights @ sq_dist_to_global_mean)


@pytest.mark.parametrize(("places", "expected_zones"), [(3, 3), (13, 12)])
def test_no_empty_zones_with_few_distinct_locations(spark, places, expected_zones):
    schema = (
        "customer_zip_code_prefix string, customer_latitude decimal(10,8),"
        " customer_longitude decimal(11,8)"
    )
    longitudes = [Decimal(5 ** (i % places)).scaleb(-7) for i in range(30)]
    customers_df = make_df(
        spark, schema, *[(str(i), 0, lng) for i, lng in enumerate(longitudes)]
    )
    assigned_zones = {
        zone for (zone,) in rows_of(zones.assign_delivery_zones(customers_df), "zone")
    }
    assert assigned_zones == set(range(expected_zones))


@pytest.mark.parametrize(
    "query",
    [
        queries.review_sentiment,
        queries.review_topics,
        queries.late_delivery_risk,
        queries.freight_cost_model,
        queries.delivery_zones,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows_of(query(spark, empty_dir)) == []
