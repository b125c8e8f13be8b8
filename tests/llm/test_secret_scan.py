"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import random
import re

import regex

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples
from vendamart.llm.queries import span_report
from vendamart.llm.secret_scan import DETECTORS, STRONG_KINDS, scan_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP01" * 2
FAKE_SECRET = "madeUp/Key0" * 4
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def brute_force_secret_scan(doc_text: str | None) -> tuple:
    spans = [
        (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
        for pattern_idx, (kind, (pattern, is_valid)) in enumerate(PATTERNS.items())
        for match in filter(is_valid, re.finditer(pattern, doc_text or ""))
    ]
    counts = [sum(span[1] == pattern_idx for span in spans) for pattern_idx in range(3)]
    return *counts, support.sha256(",".join(span[2] for span in sorted(spans)))


def test_strong_kinds_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = (
        "token PassWord api_key APIKEY secret = = : ' \" AKIA ABCDEF012345 abc 🙂"
    )
    fragments = [
        *fragments.split(),
        " ",
        "\n",
        "token=",
        "toKen=",
        *["0123456789abcdef"] * 2,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    texts += [
        None,
        "",
        "token=secret: abcdefghij",
        "f" * 500_000,
        "password=12345678 " * 30_000,
    ]
    rows = [
        *enumerate(texts),
        (None, FAKE_ACCESS_KEY),
        (0, texts[0]),
        (0, FAKE_ACCESS_KEY),
    ]
    report_df = span_report(scan_secrets(make_documents_df(spark, rows)), STRONG_KINDS)
    support.assert_no_python_udfs(report_df)
    assert to_sorted_tuples(report_df.drop("spans")) == to_sorted_tuples(
        (i, *brute_force_secret_scan(doc_text)) for i, doc_text in rows
    )


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        FAKE_SECRET: [],
        "password=abcd": [],
        "user=ana at https://db.example.com": [],
        f"{FAKE_SECRET} password=abcd": [],
        f"🙂 {FAKE_ACCESS_KEY} {FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque_token", FAKE_SECRET),
        ],
        "host: db.example.com\nuser: ana\npassword: abcd": [
            ("endpoint", "host: db.example.com"),
            ("identifier", "user: ana"),
            ("short_secret", "password: abcd"),
        ],
        "token=abcdefghi, ftp://example.com/a": [
            ("assign", "token=abcdefghi"),
            ("endpoint", "ftp://example.com/a"),
        ],
        f"{FAKE_ACCESS_KEY}{',' * 200}{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque_token", FAKE_SECRET),
        ],
        f"{FAKE_SECRET}{',' * 200}{FAKE_ACCESS_KEY}": [
            ("opaque_token", FAKE_SECRET),
            ("access", FAKE_ACCESS_KEY),
        ],
        f"{FAKE_ACCESS_KEY}{',' * 201}{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        "[one]\nuser=ana\n[two]\npassword=abcd": [],
        f"https://example.com/{FAKE_SECRET}": [],
    }
    texts = list(cases)
    actual = {
        texts[doc_id]: [(kind, texts[doc_id][start:end]) for kind, start, end in spans]
        for doc_id, spans in scan_secrets(
            make_documents_df(spark, enumerate(texts))
        ).collect()
    }
    assert actual == cases


def test_empty_table(spark):
    assert scan_secrets(make_documents_df(spark, [])).count() == 0


def brute_force_spans(doc_text: str, max_distance: int) -> set[tuple]:
    """Return the expected spans by comparing every pair of detector matches."""
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n *(?=\n|\[\w+\]\n|---)", doc_text)
    ]
    candidates = []
    for detector in DETECTORS:
        for match in re.finditer(detector.pattern, doc_text, re.ASCII):
            rules = (
                (detector.kind, detector.strong),
                (detector.weak_kind, detector.weak),
            )
            if kinds := [
                kind
                for kind, pattern in rules
                if kind and regex.search(pattern, match[0])
            ]:
                scope = sum(boundary <= match.start() for boundary in scope_boundaries)
                candidates.append(
                    (kinds[0], *match.span(), detector.role == "secret", scope)
                )
    return {
        (kind, start, end)
        for kind, start, end, is_secret, scope in candidates
        for _, other_start, other_end, *other_attrs in candidates
        if kind in STRONG_KINDS
        or (
            other_attrs == [not is_secret, scope]
            and 0 <= max(other_start - end, start - other_end) <= max_distance
        )
    }


def test_span_linking_matches_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
        "password=abcd",
        "user=ana",
        "host: db.example",
        "ftp://example.org",
    ]
    fragments += ["\n\n", "\n", "\n[other]\n", "\n---", "filler " * 3, "so", "🙂"]
    texts = [" ".join(rng.choices(fragments, k=14)) for _ in range(500)]
    actual = (
        scan_secrets(make_documents_df(spark, enumerate(texts)), reach=25)
        .orderBy("doc_id")
        .collect()
    )
    assert [set(map(tuple, row.spans)) for row in actual] == [
        brute_force_spans(doc_text, 25) for doc_text in texts
    ]
