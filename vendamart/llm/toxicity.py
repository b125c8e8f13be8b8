"""Toxicity scoring based on a fuzzy lexicon and the context of each hit.

The lexicon is learned from labelled documents: its terms are the words far more frequent in toxic
ones. `FuzzyLexicon` matches them even when misspelled. The surrounding words distinguish quotation
from abuse: each context (quoted, reported, addressed to someone) multiplies a hit's weight by its
own factor. A logistic model, fitted jointly with those factors, converts a document's total hit
weight (its evidence) into a probability.

Training reads a bounded sample. Scoring is a map-only pass over the documents, with no shuffle.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from vendamart.llm.batches import dictionary_encode_words, slice_batches
from vendamart.llm.corpus import (
    bounded_sample,
    evaluate_once,
    map_partition_rows,
    select_texts,
    split_words,
)
from vendamart.llm.fuzzy_lexicon import FuzzyLexicon
from vendamart.operators.dedupe import dedupe_keep_first
from vendamart.runtime import materialize, materialize_with_metrics

CONTEXT_WORDS = 8
CONTEXTS = ("quoted", "reported", "addressed")
# Multiplier applied to a hit's weight for each edit, relative to an exact match.
PER_EDIT_FACTOR = 0.6
# Cue words in English, German, French, Spanish and Portuguese.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quoted word term insult slur sagte schrieb nannte wort "
    "disait écrit mot dijo escribió llamó palabra disse escreveu chamou palavra".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself dich dein bist toi vous tu tú eres você".split()
)
FIRST_PERSON_WORDS = frozenset("i we ich wir je nous yo eu".split())

_TOKEN = r"[\p{L}\p{N}]+(?:[@$*!][\p{L}\p{N}]+)*+"
_TOKENS = regex.compile(_TOKEN)
_OPENS_QUOTE = regex.compile(r"""^\W*(?:["'“‘„].*\w|«)""")
_CLOSES_QUOTE = regex.compile(r"""(?:["'”’“]|»)[.,;:!?)]*$""")
_CUE_WORDS = 3
_SLICE_BYTES = 2**23
# A term's minimum number of toxic documents and minimum toxic-to-clean document frequency ratio.
_LEAST_DOCUMENTS, _LEAST_RATIO = 3, 20
_HIT_FIELDS = {
    "at": pa.int64(),
    "term": pa.string(),
    "edits": pa.float64(),
    "worth": pa.float64(),
}
_HITS_TYPE = pa.list_(pa.struct(_HIT_FIELDS | dict.fromkeys(CONTEXTS, pa.bool_())))
_CONTEXT_COMBINATIONS = list(itertools.product((False, True), repeat=len(CONTEXTS)))


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Weighted terms, an allowlist of harmless near matches, and the scoring parameters.

    `curve` holds the intercept and the coefficients of log(1 + evidence) and log(1 + words / 100).
    `factors` has a multiplier for each of the `CONTEXTS`. Their defaults are the prior for fitting.
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-2.5, 4.0, -1.5)
    factors: tuple[float, float, float] = (0.1, 0.4, 2.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000
) -> ToxicityModel:
    """Fit on a deterministic sample of up to `max_labelled` rows of `doc_id` and `toxic` (0 or 1).

    The sample size is the only limit: every word in it is evaluated, and words more frequent in
    clean documents are not treated as misspellings. The coefficients and context factors are fitted
    on a held-out quarter of the sample, using a lexicon learned from the rest, because a lexicon
    overfits its training documents.

    Null labels and ids are skipped, and an id with conflicting labels counts as toxic. Unless both
    classes are present, no terms are learned and all documents get similar scores.
    """
    folds = {"all": F.lit(True), "learning": ~F.col("calibrates")}
    sample, class_sizes = materialize_with_metrics(
        _sample_training_data(docs, labels, max_labelled), **_label_counts(folds)
    )
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN), 0)
    doc_freqs = materialize(
        sample.withColumn("word", F.explode(F.array_distinct(tokens)))
        .groupBy("word")
        .agg(*(count.alias(name) for name, count in _label_counts(folds).items()))
        .where("all_toxic + all_clean > 1")
    )
    full_model, train_model = (
        _fit_lexicon(doc_freqs, class_sizes, fold) for fold in folds
    )
    holdout = sample.where("calibrates").select("toxic", "text")
    unweighted = _with_hits(
        holdout, dataclasses.replace(train_model, factors=(1, 1, 1))
    )
    examples = unweighted.select(
        "toxic", _log_length(), *map(_sum_evidence, _CONTEXT_COMBINATIONS)
    )
    matrix = np.array(sorted(examples.collect()), float).reshape(
        -1, len(examples.columns)
    )
    return _calibrate_model(
        full_model, labels=matrix[:, 0], length=matrix[:, 1], evidence=matrix[:, 2:]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` between 0 and 1, and the `hits` that explain it.

    A hit has a word position (`at`), `term`, edit distance (`edits`), weight (`worth`) and a flag
    for each of the `CONTEXTS`. Null and empty texts have no hits and all get the same score. Only
    the text affects the score.
    """
    intercept, evidence_coef, length_coef = model.curve
    score = 1 / (
        1
        + F.exp(
            -(
                intercept
                + evidence_coef * F.log1p(_sum_evidence())
                + length_coef * _log_length()
            )
        )
    )
    return _with_hits(select_texts(docs), model).select(
        "doc_id", score.alias("score"), "hits"
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample labelled texts, keeping roughly one per cluster of near-duplicates.

    Otherwise every word in a duplicated text would become associated with that text's label.
    """
    labels_by_doc = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    labelled = bounded_sample(
        labels_by_doc.agg(F.max(F.col("toxic") > 0).alias("toxic")), max_labelled
    )

    def compute_minhash(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - 4, F.lit(1)))
        return F.array_min(
            F.transform(starts, lambda _, i: F.xxhash64(F.slice(words, i + 1, 5)))
        )

    texts = select_texts(docs).join(labelled, "doc_id")
    with_minhash = texts.withColumn(
        "family", evaluate_once(split_words(F.col("text")), compute_minhash)
    )
    return dedupe_keep_first(
        with_minhash, ["family", "toxic"], ["doc_id", "text"]
    ).select("toxic", "text", (F.pmod("family", F.lit(4)) == 0).alias("calibrates"))


def _label_counts(folds: Mapping[str, Column]) -> dict[str, Column]:
    labels = {"toxic": F.col("toxic"), "clean": ~F.col("toxic")}
    return {
        f"{fold}_{label}": F.count_if(in_fold & has_label)
        for fold, in_fold in folds.items()
        for label, has_label in labels.items()
    }


def _fit_lexicon(
    doc_freqs: DataFrame, class_sizes: Mapping[str, int], fold: str
) -> ToxicityModel:
    n_toxic = F.col(f"{fold}_toxic")
    n_clean = F.col(f"{fold}_clean")
    clean_rate = (n_clean + 0.5) / (class_sizes[f"{fold}_clean"] + 1)
    with_ratio = doc_freqs.withColumn(
        "ratio", n_toxic / max(class_sizes[f"{fold}_toxic"], 1) / clean_rate
    )
    toxic_words = with_ratio.where(
        (n_toxic >= _LEAST_DOCUMENTS) & (F.col("ratio") >= _LEAST_RATIO)
    )
    terms = {
        term.word: math.log10(term.ratio / 10) for term in sorted(toxic_words.collect())
    }

    def filter_fuzzy_matches(words: Iterable[tuple[str]]) -> Iterator[tuple[str]]:
        lexicon = FuzzyLexicon(terms)
        return (row for row in words if lexicon.match(*row))

    harmless = map_partition_rows(
        doc_freqs.where(n_clean > n_toxic).select("word"),
        filter_fuzzy_matches,
        "word string",
    )
    return ToxicityModel(
        terms, frozenset(row.word for row in harmless.collect()).difference(terms)
    )


def _sum_evidence(context: Sequence[bool] = ()) -> Column:
    """Sum the weights of all hits, or only of those that match the given `context` flags."""

    def add_hit(acc: Column, hit: Column) -> Column:
        indicators = [
            (hit[name] == flag).cast("int") for name, flag in zip(CONTEXTS, context)
        ]
        return acc + math.prod(indicators, start=hit["worth"])

    return F.aggregate("hits", F.lit(0.0), add_hit)


def _log_length() -> Column:
    return F.log1p(F.col("n_words") / 100)


def _calibrate_model(
    model: ToxicityModel, labels: np.ndarray, length: np.ndarray, evidence: np.ndarray
) -> ToxicityModel:
    """Fit the coefficients and log factors by logistic regression, regularized towards `model`.

    The Gauss-Newton steps use the conservative weights of Jaakkola and Jordan's bound (2000).
    """
    params = prior = np.array([*model.curve, *np.log(model.factors)])
    contexts = np.array(_CONTEXT_COMBINATIONS, float)
    for _ in range(500):
        weighted = evidence * np.exp(contexts @ params[3:])
        total = weighted.sum(axis=1)
        features = np.column_stack([np.ones_like(total), np.log1p(total), length])
        jacobian = np.hstack(
            [features, params[1] * weighted @ contexts / (1 + total)[:, None]]
        )
        logits = features @ params[:3]
        margins = np.maximum(np.abs(logits), 1e-6)
        weights = np.tanh(margins / 2) / (2 * margins)
        gradient = jacobian.T @ (labels - 0.5 - weights * logits) + prior - params
        hessian_bound = jacobian.T * weights @ jacobian + np.eye(len(prior))
        params = params + np.linalg.solve(hessian_bound, gradient)
    curve = params[:3].tolist()
    factors = np.exp(params[3:]).tolist()
    return dataclasses.replace(model, curve=tuple(curve), factors=tuple(factors))


def _with_hits(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the `text` column with `n_words` and `hits`."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(model.terms)
        harmless_counts = Counter(
            match[1] for match in map(lexicon.match, model.harmless) if match
        )
        for batch in slice_batches(batches, _SLICE_BYTES):
            n_words, hits = _find_hits(batch["text"], model, lexicon, harmless_counts)
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column("n_words", n_words).append_column(
                "hits", hits
            )

    passthrough_schema = texts.drop("text").schema.toDDL()
    hits_type = from_arrow_type(_HITS_TYPE).simpleString()
    return texts.mapInArrow(
        scan_partition, f"{passthrough_schema}, n_words long, hits {hits_type}"
    )


def _find_hits(
    texts: pa.Array,
    model: ToxicityModel,
    lexicon: FuzzyLexicon,
    harmless_counts: Counter[str],
) -> tuple[pa.Array, pa.Array]:
    """Return each text's word count and weighted hits, matching each distinct word only once.

    The more harmless near matches a term has, the more likely an unseen one is also harmless.
    """
    words, word_ids, offsets = dictionary_encode_words(texts)
    matches: dict[int, list[tuple[float, str]]] = {}
    for word_id, word in enumerate(map(str.lower, words)):
        for token in (word,) if word.isalpha() else _TOKENS.findall(word):
            if (match := lexicon.match(token)) and token not in model.harmless:
                matches.setdefault(word_id, []).append(match)
    positions = np.flatnonzero(np.isin(word_ids, list(matches)))
    rows = np.searchsorted(offsets, positions, side="right") - 1
    hits = [[] for _ in range(len(texts))]
    for pos, row in zip(positions.tolist(), rows.tolist(), strict=True):
        start = max(pos - CONTEXT_WORDS, offsets[row])
        stop = min(pos + CONTEXT_WORDS + 1, offsets[row + 1])
        context = classify_context(
            [words[i] for i in word_ids[start:stop]], pos - start
        )
        factor = math.prod(itertools.compress(model.factors, context))
        for edits, term in matches[word_ids[pos]]:
            weight = (
                model.terms[term]
                * (PER_EDIT_FACTOR / (1 + harmless_counts[term])) ** edits
                * factor
            )
            hits[row].append((pos - offsets[row], term, edits, weight, *context))
    return pa.array(np.diff(offsets), pa.int64()), pa.array(hits, _HITS_TYPE)


def classify_context(window: Sequence[str], hit_pos: int) -> tuple[bool, bool, bool]:
    """Return flags for whether the word at `hit_pos` is quoted, reported and addressed to someone.

    Second-person cues inside a quotation are not attributed to the writer, while those outside mark
    it as scare quotes. First-person reporting ("I said") counts as the writer's own speech, and a
    "you" before a reporting word ("you said") is the speaker rather than a target.
    """
    quote_start, quote_end = _find_enclosing_quote(window, hit_pos)
    is_reported = is_addressed = False
    prev_tokens: set[str] = set()
    for pos in range(
        max(hit_pos - _CUE_WORDS - 1, 0), min(hit_pos + _CUE_WORDS + 1, len(window))
    ):
        tokens = set(_TOKENS.findall(window[pos].lower()))
        if hit_pos - pos <= _CUE_WORDS and not quote_start <= pos <= quote_end:
            if (
                pos < hit_pos
                and tokens & REPORTING_WORDS
                and not prev_tokens & FIRST_PERSON_WORDS
            ):
                is_reported, is_addressed = True, False
            is_addressed = is_addressed or bool(tokens & ADDRESSING_WORDS)
        prev_tokens = tokens
    return (
        quote_start <= quote_end and (is_reported or not is_addressed),
        is_reported,
        is_addressed,
    )


def _find_enclosing_quote(window: Sequence[str], hit_pos: int) -> tuple[int, int]:
    """Return the inclusive word range of the quotation containing `hit_pos`, or an empty range."""
    quote_start = None
    for pos, word in enumerate(window):
        if quote_start is None and pos <= hit_pos and _OPENS_QUOTE.match(word):
            quote_start = pos
        if quote_start is not None and _CLOSES_QUOTE.search(word):
            if pos >= hit_pos:
                return quote_start, pos
            quote_start = None
    return 0, -1
