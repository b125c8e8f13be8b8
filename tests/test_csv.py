"""Tests for both CSV readers. All inputs are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import contextlib
import csv
import io
import random
import re
from datetime import datetime

import pytest

from tests.support import assert_same_rows, make_df, rows_of, collect_column
from vendamart.model.raw import business_columns
from vendamart.runtime import settings
from vendamart.sources import queries
from vendamart.sources.csv_drops import (
    get_ingest_table_spec,
    ingest_csv_files,
    parse_csv_files,
    get_quarantine_table_spec,
)

REVIEW_HEADER = business_columns("reviews")
TEXT_COLUMNS = (
    "review_id",
    "order_id",
    "review_comment_title",
    "review_comment_message",
)
SELLER_HEADER = ",".join(business_columns("sellers"))


def make_csv_files_df(spark, source_name: str, *contents: str | None):
    files = [
        (file_id, source_name, content) for file_id, content in enumerate(contents)
    ]
    return make_df(spark, "file_id bigint, source_name string, content string", *files)


def generate_reviews(rng: random.Random, count: int) -> list[list[str]]:
    tokens = [
        "a",
        "é",
        "😊",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "#",
        "NA",
        "\0",
    ]

    def random_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    return [
        [random_text(), random_text(), "5", random_text(), random_text(), "", ""]
        for _ in range(count)
    ]


def to_csv_text(records: list[list[str]], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([REVIEW_HEADER, *records])
    return buffer.getvalue()


def test_large_field_with_embedded_quotes_is_not_truncated(spark):
    message = 'diz "sim",\n' * 50_000
    content = to_csv_text([["r", "o", "1", "", message, "", ""]])
    parsed_df = parse_csv_files(make_csv_files_df(spark, "reviews", content), "reviews")
    assert rows_of(parsed_df, "review_comment_message") == [(message,)]


def test_unparseable_numbers_and_timestamps_become_null(spark):
    scores = {"40.0": 40, "-07": -7} | dict.fromkeys(
        ["4.5", "4.00", " 4", "+4", "2147483648"]
    )
    timestamps = {
        "2018-01-02 03:04:05": datetime(2018, 1, 2, 3, 4, 5),
        "2018-01-02": None,
    }
    for column, cases in (
        ("review_score", scores),
        ("review_creation_date", timestamps),
    ):
        parsed_df = parse_csv_files(
            make_csv_files_df(spark, "reviews", "\n".join([column, *cases])), "reviews"
        )
        assert collect_column(parsed_df, column, by="record_number") == list(
            cases.values()
        )


def test_product_ingestion_uses_per_file_headers_and_is_idempotent(spark, warehouse):
    files_df = make_csv_files_df(
        spark,
        "products",
        'note,product_weight_g,"product_id"\n"a, b",40.0,p1\nshort,7\n1,2,3,4',
        "product_id\np2\np2\n",
    )
    for _ in range(2):
        ingest_csv_files(warehouse, files_df.union(files_df), "products")
    stored_df = warehouse.table(get_ingest_table_spec("products")).read()
    assert_same_rows(
        rows_of(stored_df, "file_id", "product_id", "product_weight_g", "rdl_is_valid"),
        [
            (0, "p1", 40, True),
            (0, None, 7, True),
            (1, "p2", None, True),
            (1, "p2", None, True),
        ],
    )
    assert rows_of(warehouse.table(get_quarantine_table_spec("products")).read()) == [
        (0, 3, "1,2,3,4")
    ]
