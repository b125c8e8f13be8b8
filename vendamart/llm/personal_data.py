"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds every anchor: at signs, plus signs, digits, URL schemes
and keywords for identifiers or streets. A small parser for each kind of PII then expands the anchor
to the full value and validates it. Parsers never rescan consumed input, so the runtime is linear in
the text length. Documents are scanned within their existing partitions, without a shuffle.
"""

from __future__ import annotations

import functools
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from vendamart.llm.batches import slice_batches
from vendamart.llm.corpus import select_texts

_SLICE_BYTES = 2**22
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@]++(?=@[\w\[])")
_KEYWORD_SUFFIX = re.compile(r"(?i)(?: (?:number|no\.?|nr\.?))?[ :#=]{1,4}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b")
_CPF = re.compile(r"[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}\b")
_ACCOUNT = re.compile(r"[0-9](?:-?[0-9]){5,19}\b")
_NUMBER_AND_NAME = re.compile(r"\b[0-9]{1,5}(?: [A-Z][\w'-]{0,20}){1,3} \Z")
_NAME_AND_NUMBER = re.compile(
    r"(?: (?:d[aeo]s? )?[A-ZÀ-Ý][\w'-]{0,20}){1,4},? [0-9]{1,5}\b"
)
_STREET_LOOKBACK_CHARS = 80


class ParseResult(NamedTuple):
    """The span that a parser consumed, and whether it passed validation."""

    start: int
    end: int
    is_valid: bool


# A parser takes the text, the anchor's start and end, and the end of its own previous match.
type Parser = Callable[[str, int, int, int], ParseResult | None]


def _parse_email(
    domain_pattern: re.Pattern, text: str, start: int, end: int, prev_end: int
) -> ParseResult | None:
    email_start = start
    while email_start > prev_end and text[email_start - 1] in _MAILBOX_CHARACTERS:
        email_start -= 1
    match = domain_pattern.match(text, end) if email_start < start else None
    return match and ParseResult(email_start, match.end(), True)


def _parse_ip_address(text: str, start: int, _end: int, _prev_end: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [part.lstrip("0").zfill(3) for part in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )
    return ParseResult(start, match.end(), is_valid)


def _parse_card_number(text: str, start: int, _end: int, _prev_end: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return ParseResult(
        start, match.end(), 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone_number(
    text: str, start: int, end: int, _prev_end: int
) -> ParseResult | None:
    match = _PHONE_NUMBER.match(text, end)
    return match and ParseResult(
        start, match.end(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url_credentials(
    text: str, _start: int, end: int, _prev_end: int
) -> ParseResult | None:
    match = _LOGIN.match(text, end)
    return match and ParseResult(end, match.end(), True)


def _parse_street_address(
    text: str, start: int, end: int, prev_end: int
) -> ParseResult | None:
    if not _is_whole_word(text, start, end):
        return None
    if prefix_match := _NUMBER_AND_NAME.search(
        text, max(prev_end, start - _STREET_LOOKBACK_CHARS), start
    ):
        return ParseResult(prefix_match.start(), end, True)
    suffix_match = _NAME_AND_NUMBER.match(text, end)
    return suffix_match and ParseResult(start, suffix_match.end(), True)


def _make_keyword_parser(
    pattern: re.Pattern, validator: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that follows a keyword and matches `pattern`."""

    def parse(text: str, start: int, end: int, _prev_end: int) -> ParseResult | None:
        separator = (
            _KEYWORD_SUFFIX.match(text, end)
            if _is_whole_word(text, start, end)
            else None
        )
        match = separator and pattern.match(text, separator.end())
        return match and ParseResult(match.start(), match.end(), validator(match[0]))

    return parse


def _is_whole_word(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalpha() or text[end : end + 1].isalpha())


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(digits[::-2])) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4])) % 97
        == 1
    )


def _is_cpf(value: str) -> bool:
    digits = _extract_digits(value)
    return len(set(digits)) > 1 and all(
        sum(d * (check_pos + 1 - i) for i, d in enumerate(digits[:check_pos]))
        * 10
        % 11
        % 10
        == digits[check_pos]
        for check_pos in (9, 10)
    )


# Maps each kind of PII to its anchors and parser. Spans are reported in this order.
_DETECTORS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": (["@"], functools.partial(_parse_email, _DOMAIN_PATTERN)),
    "ip": (string.digits, _parse_ip_address),
    "card": (string.digits, _parse_card_number),
    "phone": (["+"], _parse_phone_number),
    "spelled_email": (
        ["[at]", " [at]", "(at)", " (at)"],
        functools.partial(_parse_email, _OBFUSCATED_DOMAIN),
    ),
    "url_login": (["http://", "https://", "ftp://", "ssh://"], _parse_url_credentials),
    "local_phone": (
        ["tel", "phone", "telefone"],
        _make_keyword_parser(
            _PHONE_NUMBER, lambda value: 7 <= len(_extract_digits(value)) <= 15
        ),
    ),
    "iban": (["iban"], _make_keyword_parser(_IBAN, _is_iban)),
    "account": (["account", "acct", "conta"], _make_keyword_parser(_ACCOUNT)),
    "ssn": (["ssn", "social security"], _make_keyword_parser(_SSN)),
    "cpf": (["cpf"], _make_keyword_parser(_CPF, _is_cpf)),
    "street_address": (
        ["street", "avenue", "road", "rua", "avenida", "calle"],
        _parse_street_address,
    ),
}
KINDS = tuple(_DETECTORS)


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (`kind`, `start`, `end`), by kind and then start.

    Offsets are zero-based code point indices, and `end` is exclusive. Spans of the same kind never
    overlap, and a value that fails validation is not searched for shorter matches. With `redact`,
    the output includes a `text` column in which each span is replaced by its kind in brackets;
    overlapping spans are merged.

    Null or empty texts have no spans. Rows are scanned independently, regardless of their ids.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _build_anchor_automaton()
        for batch in slice_batches(batches, _SLICE_BYTES):
            texts = batch["text"].to_pylist()
            spans = [_expand_anchors(automaton, text) for text in texts]
            columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            if redact:
                columns["text"] = pa.array(
                    map(_redact_spans, texts, spans), pa.string()
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return select_texts(docs).mapInArrow(
        scan_batches, f"{schema}, text string" if redact else schema
    )


def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (anchors, parse) in _DETECTORS.items():
        for anchor in anchors:
            for variant in {
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            }:
                parsers_by_anchor[variant].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for variant, parsers in parsers_by_anchor.items():
        automaton.add_word(variant, (len(variant), parsers))
    automaton.make_automaton()
    return automaton


def _expand_anchors(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, int, int]]:
    prev_ends = dict.fromkeys(KINDS, 0)
    spans = []
    for last_index, (length, parsers) in automaton.iter(text):
        start = last_index + 1 - length
        end = last_index + 1
        for kind, parse in parsers:
            if start >= prev_ends[kind] and (
                result := parse(text, start, end, prev_ends[kind])
            ):
                prev_ends[kind] = result.end
                if result.is_valid:
                    spans.append((kind, result.start, result.end))
    return sorted(spans, key=lambda span: KINDS.index(span[0]))


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
