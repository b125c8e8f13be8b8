"""Tests for PII detection. All addresses, numbers and names in this file are synthetic."""

from __future__ import annotations

import random
import re

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples
from vendamart.llm.personal_data import find_personal_data
from vendamart.llm.queries import span_report


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def brute_force_pii_scan(value: str | None) -> tuple:
    spans_per_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, value or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in PATTERNS.items()
    ]
    return *map(len, spans_per_kind), support.sha256(
        ",".join(span for spans in spans_per_kind for span in spans)
    )


def test_common_pii_types_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = "@ @b.c . . - + +1 ( ) a ab.c 0 1 25 256 007 1.2. 3.4 555 4111 4111111111111111 🙂 ٣ _"
    fragments = [*fragments.split(), " ", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(5000)]
    texts += [
        None,
        "",
        "a@b.c@d.e",
        "1.2.3.4.5.6.7.8",
        "1.2.3." + "0" * 5000,
        "x@y.z " * 100_000,
    ]
    rows = [*enumerate(texts), (None, "a@b.c"), (0, texts[0]), (0, "1.2.3.4")]
    report = span_report(
        find_personal_data(make_documents_df(spark, rows)), list(PATTERNS)
    )
    expected = [(doc_id, *brute_force_pii_scan(value)) for doc_id, value in rows]
    assert all(
        sum(row[column] for row in expected[:5000]) > 200 for column in range(1, 5)
    )
    assert to_sorted_tuples(report.drop("spans")) == to_sorted_tuples(expected)


def test_redacts_validated_spans_from_context_keywords_and_uri_schemes(spark):
    cases = {
        "IBAN: GB82 WEST 1234 5698 7654 32.": "IBAN: [IBAN].",
        "IBAN: GB83 WEST 1234 5698 7654 32.": None,
        "CPF 111.444.777-35 ok": "CPF [CPF] ok",
        "CPF 111.444.777-36 or cpf 111.111.111-11": None,
        "Social security number 123-45-6789": "Social security number [SSN]",
        "ssn 000-45-6789, and 123-45-6789 unannounced": None,
        "Account no. 12345-678": "Account no. [ACCOUNT]",
        "accounting 12345678, hotel 12345678": None,
        "🙂 tel:555 0100 123": "🙂 tel:[LOCAL_PHONE]",
        "ana [at] example [dot] com, ok": "[SPELLED_EMAIL], ok",
        "https://ana:pw@example.com/x": "https://[URL_LOGIN]/x",
        "https://example.com/a": None,
        "at 12 Old Mill Road, or Rua das Flores, 250": "at [STREET_ADDRESS], or [STREET_ADDRESS]",
        "down the road 5 miles": None,
        "mailto:ana@example.com +1 (555) 555-0100": "mailto:[EMAIL] [PHONE]",
    }
    texts = list(cases)
    result = find_personal_data(
        make_documents_df(spark, enumerate(texts)), redact=True
    ).collect()
    assert {texts[row.doc_id]: row.text for row in result} == {
        value: redacted or value for value, redacted in cases.items()
    }


def test_scans_repeated_anchors_in_linear_time(spark):
    texts = ["a" * 300_000 + "@", "@" * 300_000, "1" * 300_000, "+1" + " " * 300_000]
    texts += ["tel 1" * 60_000]
    result = find_personal_data(make_documents_df(spark, enumerate(texts)))
    assert [row.spans for row in result.collect()] == [[]] * len(texts)


def test_redacts_text_with_invalid_utf8(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'FF') || ' a@b.c' AS text")
    redacted = find_personal_data(docs, redact=True).first().text
    assert redacted == "\N{REPLACEMENT CHARACTER} [EMAIL]"


def test_empty_table(spark):
    assert find_personal_data(make_documents_df(spark, []), redact=True).count() == 0


def generate_pii_cases(rng: random.Random) -> list[tuple]:
    """Generate a random (kind, prefix, value, suffix, is_valid) case for each extended PII type."""

    def generate_digits(count: int) -> str:
        return "".join(rng.choices("0123456789", k=count))

    def compute_check_digit(value: str) -> str:
        remainder = (
            sum(int(digit) * weight for weight, digit in enumerate(value[::-1], 2)) % 11
        )
        return str(11 - remainder if remainder > 1 else 0)

    bban = generate_digits(18)
    cpf = generate_digits(9)
    variant = rng.randrange(2)
    length = rng.randint(4, 22)
    cpf += compute_check_digit(cpf)
    ssn_area = rng.choice(["000", "666", "912", "123"])
    return [
        (
            "iban",
            "IBAN ",
            f"DE{98 - int(f'{bban}131400') % 97 - variant:02d}{bban}",
            "",
            not variant,
        ),
        (
            "cpf",
            "cpf: ",
            f"{cpf}{(int(compute_check_digit(cpf)) + variant) % 10}",
            "",
            not variant,
        ),
        (
            "ssn",
            "SSN ",
            f"{ssn_area}-1{generate_digits(1)}-1{generate_digits(3)}",
            "",
            ssn_area == "123",
        ),
        ("account", "Acct no. ", generate_digits(length), "", 6 <= length <= 20),
        (
            "local_phone",
            "hotel "[2 * variant :],
            generate_digits(length),
            "",
            variant and 7 <= length <= 15,
        ),
        (
            "spelled_email",
            "",
            f"a{generate_digits(2)} (at) example{' (dot) org' * variant}",
            "",
            variant,
        ),
        (
            "url_login",
            "ssh://",
            f"u{generate_digits(3)}",
            "/@"[variant] + "host",
            variant,
        ),
        (
            "street_address",
            "",
            f"{generate_digits(3)} {'eE'[variant]}lm Street",
            "",
            variant,
        ),
    ]


def test_detects_exact_spans_of_valid_extended_pii(spark):
    rng, texts, expected = random.Random(6), [], []
    for _ in range(300):
        value, spans = "", set()
        for kind, prefix, candidate, suffix, is_valid in rng.sample(
            generate_pii_cases(rng), 6
        ):
            value += prefix + candidate
            spans |= (
                {(kind, len(value) - len(candidate), len(value))} if is_valid else set()
            )
            value += suffix + rng.choice(["; ", ";\n", "! 🙂 "])
        texts.append(value)
        expected.append(spans)
    result = (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        {tuple(s) for s in row.spans if s.kind not in PATTERNS} for row in result
    ] == expected
