from __future__ import annotations

import hashlib
import itertools
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples, text
from vendamart import runtime
from vendamart.llm.bpe import (
    WordTokenizer,
    decode_documents,
    encode_documents,
    encode_runs,
)
from vendamart.llm.queries import token_report, get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def ours():
    return WordTokenizer(get_tokenizer_path())


def assert_same_tokens(tokenizer, reference, words):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(words, add_special_tokens=False)
    ]
    assert tokenizer.encode_words(words).to_pylist() == expected


def test_encode_and_decode_match_reference_tokenizer(spark, library):
    texts = [
        None,
        "",
        " \n\t ",
        " It's 2024: DON'T panic!!'s ",
        "ΟΔΟΣ İstanbul école Straße 漢字かな 🙂🙂\xa0x y\x85z\x1cq\x00",
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endof",
        "ab" * 50_000,
        text("long", 400_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    expected = []
    for doc_id, value in rows:
        ids = library.encode(value or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    docs = make_documents_df(spark, rows, partitions=1)
    assert to_sorted_tuples(
        encode_documents(docs, get_tokenizer_path(), round_trip=True)
    ) == to_sorted_tuples(expected)
    decoded = decode_documents(
        encode_documents(docs, get_tokenizer_path()), get_tokenizer_path()
    )
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc_id, value) for doc_id, _, value in expected
    )


@pytest.mark.parametrize(
    ("batch_rows", "runs"),
    [
        (100, [[1, 1, 1, None, 2], [3, 4], [5], [6]]),
        (4, [[1, 1, 1, None], [2], [3, 4], [5], [6]]),
    ],
)
def test_encodes_consecutive_duplicates_once_and_preserves_all_rows(
    spark, library, batch_rows, runs
):
    rows = [(doc_id, "said again") for doc_id in (1, 1, 1, None, 2)]
    rows += [(3, None), (4, ""), (5, "said again"), (6, "said again!")]
    expected = []
    for doc_id, value in rows:
        ids = library.encode(value or "", add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        digests = (
            hashlib.sha256(hash_input.encode()).hexdigest()
            for hash_input in hash_inputs
        )
        expected.append((doc_id, len(ids), *digests, ids))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    with runtime.settings(spark, batch_conf):
        encoded = encode_runs(docs, get_tokenizer_path(), round_trip=True)
        assert [run.doc_ids for run in encoded.collect()] == runs
        assert to_sorted_tuples(token_report(encoded)) == to_sorted_tuples(expected)


def test_words_with_shared_prefixes_match_reference(ours, library):
    words = [
        "".join(w) for n in range(1, 8) for w in itertools.product("aen", repeat=n)
    ]
    assert_same_tokens(
        ours, library, words + [c * n for c in "!.o-" for n in range(1, 70)]
    )


def test_words_built_from_vocabulary_match_reference(ours, library):
    rng = random.Random(6)
    entries = sorted(
        token.removesuffix("</w>") for token in library.get_vocab() if token.isascii()
    )
    concatenated = ["".join(rng.choices(entries, k=2)) for _ in range(20_000)]
    assert_same_tokens(ours, library, entries + concatenated)


def test_latin_characters_in_varied_contexts_match_reference(ours, library):
    characters = map(chr, range(0x21, 0x250))
    assert_same_tokens(ours, library, [f"{c}a{c}{c}1{c}'{c}" for c in characters])


@settings(max_examples=300, deadline=None, database=None)
@given(st.text())
def test_arbitrary_text_matches_reference(ours, library, value):
    ids = ours.encode_words(support.split_words(value)).flatten().to_pylist()
    assert ids == library.encode(value, add_special_tokens=False).ids


def test_decoding_skips_invalid_token_ids(spark, library):
    encoded = spark.sql(
        "SELECT * FROM VALUES (1, array(320, NULL, -1, 99999, 49407)), (2, NULL) t(doc_id, ids)"
    )
    expected = [(1, library.decode([320, 49407], skip_special_tokens=False)), (2, "")]
    assert to_sorted_tuples(decode_documents(encoded, get_tokenizer_path())) == expected


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end-of-word"):
        WordTokenizer(str(Path(get_tokenizer_path()).with_name("byte_bpe_50k.json")))


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_input(spark, rows):
    encoded = encode_documents(
        make_documents_df(spark, rows), get_tokenizer_path(), round_trip=True
    )
    assert to_sorted_tuples(encoded) == [(1, [], "")] * len(rows)
