"""Quality filters based on text statistics and a likelihood ratio against trusted documents.

Unigrams, bigrams and two-character word suffixes, which are most sensitive to markup and noise, are
hashed into a fixed number of buckets (following Xie et al., 2023). One multinomial over the buckets
models the trusted documents, another the whole corpus. A document's score is the mean
log-likelihood ratio over its n-grams, so it is independent of document length.

Only built-in expressions are used. N-grams are exploded and summed within one codegen stage, which
is much faster than a higher-order array function, and only the partial sums are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.llm.corpus import (
    bounded_sample,
    evaluate_once,
    select_texts,
    text_or_empty,
    split_words,
)
from vendamart.runtime import materialize_with_metrics

NUM_BUCKETS = 2**16
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 3
_MICRO = 1_000_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. `min_score` is in nats per n-gram; 0 is a typical score."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.5


def fit_ngram_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    max_trusted: int = 100_000,
    smoothing: float = 5.0,
) -> DataFrame:
    """Fit the model: the `log_ratio` of trusted to corpus probability for each `bucket`.

    A single pass counts the n-grams of all `docs` and of those whose `doc_id` is in `trusted`.
    Ratios are stored as integer millionths of a nat, so sums do not depend on aggregation order.

    The trusted model uses a deterministic sample of at most `max_trusted` distinct ids; null and
    unknown ids match no documents. It adds `smoothing` pseudocounts per bucket, scaled
    proportionally for the corpus model, so sparse buckets have a log-ratio near 0. Without trusted
    text, all log-ratios are 0.
    """
    trusted_ids = bounded_sample(
        trusted.select("doc_id").dropna().distinct(), max_trusted
    )
    counts, metrics = materialize_with_metrics(
        select_texts(docs)
        .join(trusted_ids.withColumn("is_trusted", F.lit(True)), "doc_id", "left")
        .select("is_trusted", split_words(F.col("text")).alias("words"))
        .transform(_explode_words)
        .select("is_trusted", F.explode(F.array(*_ngram_buckets())).alias("bucket"))
        .filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("trusted"), F.count("*").alias("raw")),
        trusted_share=F.try_divide(F.sum("trusted"), F.sum("raw")),
    )
    expected = F.col("raw") * (metrics["trusted_share"] or 0.0)
    log_ratio = F.log((F.col("trusted") + smoothing) / (expected + smoothing))
    return counts.select(
        "bucket", F.rint(log_ratio * _MICRO).cast("long").alias("log_ratio")
    )


def assess_quality(
    docs: DataFrame,
    model: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id`, the `STATISTICS`, `base_failed`, `kept` and the model `score` for each row.

    `word_chars` counts the characters in words and `n_symbols` counts occurrences of `SYMBOLS`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words covered by three-word windows that occur more than once in the text. Rows with too few
    words or too much repetition set `base_failed`; the rest are kept if they reach `min_score`.

    A null or empty text gets all zeros and fails. Each row is assessed on its text alone.
    """
    doc_id = F.explode(F.array_repeat("doc_id", F.col("copies").cast("int"))).alias(
        "doc_id"
    )
    assessments = _assess_distinct_docs(docs, model, thresholds)
    return assessments.select(doc_id, *STATISTICS, "base_failed", "kept", "score")


def drop_low_quality(
    docs: DataFrame,
    model: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass `assess_quality`."""
    rejected = _assess_distinct_docs(docs, model, thresholds).filter("NOT kept")
    join_key = F.struct(
        F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()).alias("text_hash")
    )
    return (
        docs.select(F.struct("*").alias("row"), join_key.alias("key"))
        .join(
            rejected.select(F.struct("doc_id", "text_hash").alias("key")),
            "key",
            "left_anti",
        )
        .select("row.*")
    )


def _assess_distinct_docs(
    docs: DataFrame, model: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Assess each distinct (id, text) pair, recording its input row count in `copies`."""
    words = _explode_words(_compute_text_stats(docs))
    buckets = _ngram_buckets()
    for kind, bucket in enumerate(buckets):
        # Safe to broadcast: the model has at most `NUM_BUCKETS` rows.
        ratios = F.broadcast(model.toDF(f"bucket_{kind}", f"ratio_{kind}"))
        words = words.withColumn(f"bucket_{kind}", bucket).join(
            ratios, f"bucket_{kind}", "left"
        )
    total = F.sum(sum(F.zeroifnull(f"ratio_{kind}") for kind in range(len(buckets))))
    score = total / F.greatest(F.count("word") * len(buckets), F.lit(1)) / _MICRO
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    return (
        words.groupBy("doc_id", "text_hash")
        .agg(
            *(F.max(name).cast("long").alias(name) for name in STATISTICS),
            score.alias("score"),
            F.count_if(F.zeroifnull("at") == 0).alias("copies"),
        )
        .withColumn(
            "base_failed", (F.col("n_words") < thresholds.min_words) | too_repetitive
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("score") >= thresholds.min_score)
        )
    )


def _explode_words(rows: DataFrame) -> DataFrame:
    """Explode `words` into `word`, its position `at` and the `following` word; nulls if empty."""
    pairs = F.arrays_zip(
        "words", F.slice("words", 2, F.size("words")).alias("following")
    )
    exploded = rows.select("*", F.posexplode_outer(pairs).alias("at", "pair")).drop(
        "words"
    )
    return exploded.selectExpr("*", "pair.words AS word", "pair.following")


def _ngram_buckets() -> list[Column]:
    word = F.col("word")
    next_word = F.col("following")
    ngrams = ([word], [word, next_word], [F.substring(word, -2, 2)])
    return [
        F.when(
            word.isNotNull(), F.hash(F.lit(kind), *ngram).bitwiseAND(NUM_BUCKETS - 1)
        )
        for kind, ngram in enumerate(ngrams)
    ]


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    dup_line_count = evaluate_once(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )
    words = F.col("words")
    return (
        select_texts(docs)
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            split_words(F.col("text")).alias("words"),
            F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
            dup_line_count.alias("n_dup_lines"),
        )
        .withColumn("windows", _sorted_window_hashes(words))
        .withColumns(
            {
                "n_words": F.size("words"),
                "word_chars": F.length(F.concat_ws("", "words")),
                "n_repeat_words": _count_repeated_words(
                    words, _find_repeat_candidates(F.col("windows"))
                ),
            }
        )
    )


def _sorted_window_hashes(words: Column) -> Column:
    """Pack each window's hash (high 32 bits) and position (low 32 bits) into a long, and sort."""
    num_windows = F.greatest(F.size(words) - (_REPEAT_WINDOW - 1), F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(words, offset + 1, num_windows) for offset in range(_REPEAT_WINDOW))
    )
    return F.sort_array(
        F.transform(
            windows, lambda window, pos: F.shiftleft(F.xxhash64(window), 32) + pos
        )
    )


def _find_repeat_candidates(window_hashes: Column) -> Column:
    """Return the positions of windows that share a hash and so may be repeats."""
    match_indices = F.filter(
        F.sequence(F.lit(0), F.size(window_hashes)),
        lambda i: F.shiftright(
            F.get(window_hashes, i).bitwiseXOR(F.get(window_hashes, i + 1)), 32
        )
        == 0,
    )
    pairs = F.flatten(
        F.transform(
            match_indices, lambda i: F.array(window_hashes[i], window_hashes[i + 1])
        )
    )
    return F.transform(
        F.array_distinct(pairs), lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")
    )


def _count_repeated_words(words: Column, candidates: Column) -> Column:
    """Count the words in repeated windows, comparing candidate text to rule out hash collisions."""

    def word_positions(start: Column) -> list[Column]:
        return [start + offset for offset in range(_REPEAT_WINDOW)]

    def build_window(start: Column) -> Column:
        text = F.concat_ws(" ", *(words[pos] for pos in word_positions(start)))
        return F.struct(text.alias("text"), start.alias("at"))

    def count_covered_words(windows: Column) -> Column:
        def is_repeat(window: Column, i: Column) -> Column:
            return window["text"].isin(
                F.get(windows, i - 1)["text"], F.get(windows, i + 1)["text"]
            )

        positions = F.transform(
            F.filter(windows, is_repeat), lambda w: F.array(*word_positions(w["at"]))
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return evaluate_once(
        F.sort_array(F.transform(candidates, build_window)), count_covered_words
    )
