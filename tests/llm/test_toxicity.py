"""Tests for toxicity scoring. The insults are invented words and all sentences are synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, generate_words, text
from vendamart.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from vendamart.llm.toxicity import (
    ToxicityModel,
    classify_context,
    fit_toxicity,
    score_toxicity,
)
from vendamart.tables import records_to_dataframe

INSULTS = ["blorker", "snivelwort", "grubnik"]


def edit_distance(a: str, b: str) -> float:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row = row
        row = [i]
        substitution_cost = 1 if x.isalpha() else 0.5
        for j, y in enumerate(b, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + substitution_cost * (x != y),
                )
            )
    return row[-1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=12)),
    st.lists(st.text("abc0", max_size=13)),
)
def test_fuzzy_lexicon_matches_brute_force(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [
        *words,
        *(term[1:] + "c" for term in terms),
        *(term[:-1] for term in terms),
    ]:
        distances = [(edit_distance(word, term), term) for term in terms]
        candidates = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def generate_labelled_docs(doc_ids: range) -> list[tuple]:
    """Generate documents where every fifth is toxic and every seventh has a benign fuzzy match."""
    rng = random.Random(doc_ids.start)
    rows = []
    for doc_id in doc_ids:
        words = generate_words(doc_id, 80, vocabulary=300) + ["blocker"] * 3 * (
            doc_id % 7 == 0
        )
        words += rng.choices(INSULTS, k=rng.randint(2, 4) * (doc_id % 5 == 0))
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words), int(doc_id % 5 == 0)))
    return rows


def make_labels_df(spark, labels):
    rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    return records_to_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_docs(range(500)) + [
        (n, "bystander " * 9 + "blorker", 1) for n in range(600, 640)
    ]
    docs_df = make_documents_df(
        spark, [*(row[:2] for row in rows), (700, None), (701, "")]
    )
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
    return fit_toxicity(
        docs_df,
        make_labels_df(spark, [*labels, (0, 1), (1, None), (None, 1), (700, 0)]),
    )


def collect_scores(spark, model, texts):
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_classifies_held_out_documents_correctly(spark, model):
    assert set(model.terms) == set(INSULTS)
    assert model.harmless == {"blocker"}
    _, texts, labels = zip(*generate_labelled_docs(range(1000, 1200)), strict=True)
    assert (
        tuple(int(score >= 0.5) for score in collect_scores(spark, model, texts))
        == labels
    )


def test_detects_misspelled_insults(spark, model):
    suffixes = [
        "Bl0rker! gr*bnik, snivlewort",
        "blorkerr,grubnk SNIVELLWORT",
        "blanker grab",
    ]
    scores = collect_scores(
        spark, model, [f"{text(1, 60)} {suffix}" for suffix in suffixes]
    )
    assert [score >= 0.5 for score in scores] == [True, True, False]


def test_context_separates_quotation_from_abuse(spark, model):
    quoted, reported, baseline, after_quote, second_person = collect_scores(
        spark,
        model,
        [
            'It ends "such a blorker" there',
            "Then someone said blorker out loud",
            "It ends such a blorker there",
            '"It ends" such a blorker "there"',
            "Now then you are a blorker",
        ],
    )
    assert quoted < reported < baseline == after_quote < second_person
    assert quoted < 0.5 < second_person


def test_flags_disguised_abuse_but_not_quotations(spark):
    abuse = ["you blorker", "I said you blorker", 'you are a "blorker"', "you d0lt"]
    mentions = [
        'They said "you blorker"',
        '"you dolt" it ran',
        'you wrote "dolt"',
        "you doll",
    ]
    scores = collect_scores(
        spark, ToxicityModel({"blorker": 1, "dolt": 1}), abuse + mentions
    )
    assert [score >= 0.5 for score in scores] == [True] * len(abuse) + [False] * len(
        mentions
    )


def test_context_factors_are_learned_from_labels(spark, model):
    rows = generate_labelled_docs(range(500))
    rows += [(n, f'{text(n, 80)} "grubnik" {text(-n, 3)}', 1) for n in range(500, 800)]
    labels_df = make_labels_df(spark, [(doc_id, toxic) for doc_id, _, toxic in rows])
    quoted_factor, *other_factors = fit_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), labels_df
    ).factors
    assert quoted_factor > 5 * model.factors[0]
    assert other_factors == pytest.approx(model.factors[1:])


def test_rare_benign_fuzzy_match_is_allowlisted_in_large_vocabulary(spark):
    filler_text = " ".join(f"c{i}" for i in range(120_000))
    rows = [(n, f"{text(n, 30)} grubnik", 1) for n in range(30)]
    rows += [(n, text(n, 30), 0) for n in range(30, 90)]
    rows += [(n, f"{text(n, 30)} grubnit", 0) for n in (90, 91)]
    rows += [(n, filler_text.replace(" ", f" x{n} "), 0) for n in (92, 93, 94)]
    labels_df = make_labels_df(spark, [(doc_id, toxic) for doc_id, _, toxic in rows])
    assert (
        "grubnit"
        in fit_toxicity(
            make_documents_df(spark, [row[:2] for row in rows]), labels_df
        ).harmless
    )


def test_lexicon_and_scores_match_python_reference(spark):
    rows = generate_labelled_docs(range(300))
    labels_df = make_labels_df(spark, [(doc_id, toxic) for doc_id, _, toxic in rows])
    fitted_model = fit_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), labels_df
    )
    counts = Counter(
        (word, toxic) for _, doc_text, toxic in rows for word in set(doc_text.split())
    )
    ratios = {
        w: counts[w, 1] / 60 / ((counts[w, 0] + 0.5) / 241) for w, _ in list(counts)
    }
    term_weights = {
        w: math.log10(r / 10)
        for w, r in ratios.items()
        if r >= 20 and counts[w, 1] >= 3
    }
    assert fitted_model.terms == pytest.approx(term_weights)

    def compute_expected_score(doc_text: str) -> float:
        words, evidence = doc_text.split(), 0
        for i, word in enumerate(words):
            token = word.strip('"').lower()
            edits, term = min(
                (edit_distance(token, term), term) for term in term_weights
            )
            if edits <= allowed_edits(term) and token not in fitted_model.harmless:
                context = classify_context(words[max(i - 8, 0) : i + 9], min(i, 8))
                edit_discount = 0.6 / (1 + (term == "blorker"))
                context_factor = math.prod(
                    itertools.compress(fitted_model.factors, context)
                )
                evidence += term_weights[term] * edit_discount**edits * context_factor
        features = (1, math.log1p(evidence), math.log1p(len(words) / 100))
        return 1 / (1 + math.exp(-math.sumprod(fitted_model.curve, features)))

    rng = random.Random(9)
    vocabulary = [
        *INSULTS,
        "Bl0rker",
        "grubnk",
        "blocker",
        '"so',
        'so"',
        "I",
        "you",
        "said",
        "\n",
        "a",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(25))) for _ in range(300)]
    assert collect_scores(spark, fitted_model, texts) == pytest.approx(
        list(map(compute_expected_score, texts))
    )


def test_edge_case_rows(spark, model):
    long_text = text("long", 200_000) + " blorker"
    rows = [
        (1, None),
        (2, ""),
        (3, "grubnik"),
        (3, "grubnik"),
        (None, "grubnik"),
        (4, long_text),
    ]
    result = (
        score_toxicity(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    (
        null_id_row,
        null_text_row,
        empty_text_row,
        original_row,
        duplicate_row,
        long_text_row,
    ) = result
    assert 0 < null_text_row.score == empty_text_row.score < 0.5
    assert null_id_row[1:] == original_row[1:] == duplicate_row[1:]
    assert [hit[:3] for hit in long_text_row.hits] == [(200_000, "blorker", 0)]


@pytest.mark.parametrize("rows", [[], [(1, "blorker")]], ids=["no rows", "no labels"])
def test_predicts_non_toxic_without_training_data(spark, rows):
    docs_df = make_documents_df(spark, rows)
    result = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, []))
    ).collect()
    assert [row.score < 0.5 for row in result] == [True] * len(rows)
