"""Sentiment scoring and topic classification over the full text of review comments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.functions.classes import first_matching_label
from vendamart.functions.text import fold_case_and_accents
from vendamart.functions.times import timestamp_ntz_literal
from vendamart.learning import TRAINING_CUTOFF
from vendamart.runtime import materialize_with_metrics

# Feature hashing bounds the model size regardless of the vocabulary size.
NUM_TERM_BUCKETS = 2**18
# Weights are fixed-point integers, so their sum does not depend on aggregation order.
_WEIGHT_SCALE = 1_000_000

OTHER_TOPIC = "other"
# Portuguese word stems for each topic, lowercased and without accents.
TOPIC_STEMS = {
    "delivery": (
        "entreg",
        "transportador",
        "correio",
        "remessa",
        "encomenda",
        "pacote",
        "caixa",
        "embalage",
        "envi",
        "cheg",
        "receb",
        "atras",
        "adiantad",
        "prazo",
        "pontual",
        "rastre",
        "extravi",
    ),
    "quality": (
        "qualidade",
        "material",
        "acabamento",
        "tecido",
        "tamanho",
        "modelo",
        "encaixe",
        "defeit",
        "quebr",
        "rach",
        "descasc",
        "fragil",
        "resistente",
        "funcion",
        "original",
        "falsific",
    ),
    "price": (
        "preco",
        "valor",
        "custo",
        "frete",
        "parcela",
        "caro",
        "carissim",
        "barat",
        "pechincha",
        "desconto",
        "promoca",
        "cobr",
        "compensa",
        "bolso",
    ),
    "service": (
        "atend",
        "loja",
        "vendedor",
        "equipe",
        "central",
        "suporte",
        "respond",
        "resposta",
        "contato",
        "troca",
        "devol",
        "reembols",
        "cancel",
    ),
}


def score_review_sentiment(
    reviews: DataFrame, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score each comment from -1 to 1 using naive Bayes over unigrams and bigrams.

    The model is trained on reviews before `training_cutoff`, with 4-5 stars as positive and 1-2 as
    negative. Bigrams let it distinguish `é caro` from `nada caro`. If either class is missing from
    the training set, every score is 0.
    """
    is_positive = F.expr("if(review_score IN (1, 2, 4, 5), review_score > 3, NULL)")
    is_training = is_positive.isNotNull() & (
        F.col("review_creation_date") < timestamp_ntz_literal(training_cutoff)
    )
    terms = _explode_terms(
        _extract_comments(reviews).select(
            "review_id",
            "review_score",
            "text",
            is_positive.alias("praise"),
            F.coalesce(is_training, F.lit(False)).alias("is_training"),
        )
    )
    weights = F.broadcast(
        _compute_term_weights(terms.filter("is_training AND term IS NOT NULL"))
    )
    # Terms are correlated; dividing by sqrt(term count) keeps long comments from saturating.
    log_odds = F.try_divide(F.sum("weight") / _WEIGHT_SCALE, F.sqrt(F.count("weight")))
    score = F.coalesce(F.tanh(log_odds / 2), F.lit(0)).cast("decimal(3,2)")
    return (
        terms.join(weights, "term", "left")
        .groupBy("review_id", "review_score", "is_training")
        .agg(score.alias("rdl_sentiment_score"))
    )


def _compute_term_weights(training_terms: DataFrame) -> DataFrame:
    """Compute each term's log-likelihood ratio for positive versus negative reviews."""
    counts, totals = materialize_with_metrics(
        training_terms.groupBy("term").agg(
            F.count_if("praise").alias("good"),
            F.count_if(~F.col("praise")).alias("bad"),
        ),
        good=F.sum("good"),
        bad=F.sum("bad"),
    )
    if not (totals["good"] and totals["bad"]):
        return counts.select("term", F.lit(0).alias("weight"))
    # Smooth with two pseudocounts, split by class prior, to shrink rare terms towards neutral.
    positive_prior = totals["good"] / (totals["good"] + totals["bad"])
    ratio = (F.col("good") / positive_prior + 2) / (
        F.col("bad") / (1 - positive_prior) + 2
    )
    return counts.select("term", _to_fixed_point(F.log(ratio)).alias("weight"))


def classify_review_topics(
    reviews: DataFrame,
    labelled_df: DataFrame | None = None,
    topic_stems: Mapping[str, Sequence[str]] = TOPIC_STEMS,
) -> DataFrame:
    """Assign each comment its main topic, or `other`.

    If `labelled_df` provides `comment_text` and `topic` examples, train naive Bayes on them.
    Otherwise, choose the topic with the most stem matches. Ties go to the topic listed first.
    Per-topic match counts are always returned, since a comment can cover several topics.
    """
    mention_counts = {
        f"{topic}_mentions": F.regexp_count(
            "text", F.lit(rf"(?<!\p{{L}})(?:{'|'.join(stems)})")
        )
        for topic, stems in topic_stems.items()
    }
    max_mentions = F.greatest(F.lit(1), *mention_counts)
    topic = first_matching_label(
        {name: F.col(f"{name}_mentions") == max_mentions for name in topic_stems}
    )
    comments = (
        _extract_comments(reviews)
        .withColumns(mention_counts)
        .withColumn("topic", topic.otherwise(OTHER_TOPIC))
    )
    if labelled_df is not None:
        comments = _with_learned_topics(
            comments, labelled_df, [*topic_stems, OTHER_TOPIC]
        )
    return comments.selectExpr(
        "review_id",
        "order_id",
        "review_score",
        "topic AS rdl_review_category",
        *mention_counts,
    )


def _with_learned_topics(
    comments: DataFrame, labelled_df: DataFrame, topics: list[str]
) -> DataFrame:
    """Replace `topic` with a naive Bayes prediction if at least two topics have training data.

    Labels are trimmed and matched ignoring case and accents. Unknown labels are skipped.
    """
    examples = labelled_df.select(
        fold_case_and_accents(F.col("comment_text")).alias("text"),
        F.trim(fold_case_and_accents(F.col("topic"))).alias("label"),
    ).filter(F.col("label").isin(topics))
    counts, totals = materialize_with_metrics(
        _explode_terms(examples)
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(*(F.count_if(F.col("label") == name).alias(name) for name in topics)),
        **{name: F.sum(name) for name in topics},
    )
    seen_topics = [name for name in topics if totals[name]]
    if len(seen_topics) < 2:
        return comments
    priors = {
        name: totals[name] / sum(totals[other] for other in seen_topics)
        for name in seen_topics
    }
    # Smooth with two pseudocounts, split by topic prior, so a single rare term cannot dominate.
    log_weights = {name: F.log(F.col(name) / priors[name] + 2) for name in seen_topics}
    weights = counts.select(
        "term",
        *(_to_fixed_point(log_weights[name]).alias(name) for name in seen_topics),
    )
    scores = {
        name: F.zeroifnull(F.sum(name)) + _to_fixed_point(F.log(F.lit(priors[name])))
        for name in seen_topics
    }
    best_topic = first_matching_label(
        {name: scores[name] == F.greatest(*scores.values()) for name in seen_topics}
    )
    predictions = (
        _explode_terms(comments.select("review_id", "text"))
        .join(F.broadcast(weights), "term", "left")
        .groupBy("review_id")
        .agg(best_topic.alias("topic"))
    )
    return comments.drop("topic").join(predictions, "review_id")


def _to_fixed_point(weight: Column) -> Column:
    return (weight * _WEIGHT_SCALE).cast("bigint")


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode `text` into a hashed `term` per distinct unigram and bigram, or one null if none."""
    return (
        df.withColumn(
            "words", F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+|\p{So}"), 0)
        )
        .withColumn(
            "pairs", F.expr("transform(words, (w, i) -> w || ' ' || get(words, i + 1))")
        )
        .withColumn(
            "term", F.explode_outer(F.array_compact(F.array_union("words", "pairs")))
        )
        .withColumn(
            "term", F.expr(f"nvl2(term, pmod(hash(term), {NUM_TERM_BUCKETS}), NULL)")
        )
    )


def _extract_comments(reviews: DataFrame) -> DataFrame:
    message = F.col("review_comment_message")
    return reviews.filter(message.isNotNull()).withColumn(
        "text", fold_case_and_accents(message)
    )
