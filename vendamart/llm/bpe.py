"""Byte-pair encoding by depth-first traversal of a trie of distinct words.

Removing the last token of an encoding gives the encoding of the remaining prefix, so only the last
token needs to be stored per prefix. It is the unique token that ends the prefix and is compatible
with the preceding token, meaning no merge crosses their boundary (Berglund and van der Merwe,
2023). It is computed once per trie node and shared by all words with that prefix. A word's tokens
are then recovered by backtracking along its path.

Each task processes the distinct words of a few megabytes of text at a time. No shuffle is needed,
and only the vocabulary is sent to the tasks.
"""

from __future__ import annotations

import itertools
import json
import math
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vendamart.llm.batches import Batches, dictionary_encode_words, slice_batches
from vendamart.llm.corpus import select_texts

_TRIE_BYTES = 2**23
_OUTPUT_BYTES = 2**20
_MAX_CACHED_PAIRS = 500_000
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
# Printable Latin characters are already NFC, with stable case and category across Unicode versions.
_NON_LATIN_PATTERN = re.compile(r"[^\x21-\x7e\xa1-\u017f]")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document into `doc_id` and `ids`, plus `decoded` if `round_trip` is set.

    The file must be in the `tokenizers` library's format and describe a lowercasing, byte-level
    BPE with an end-of-word suffix. The ids match the library's output without added special tokens;
    special tokens present in the text are recognized. Executors do not need access to the file.

    Null, empty or blank texts produce no tokens, and long texts are not truncated. All rows are
    preserved, including duplicates and rows with a null id. Extra columns are ignored.
    """
    return explode_runs(encode_runs(docs, tokenizer_path, round_trip))


def encode_runs(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Like `encode_documents`, but collapse consecutive equal texts into one row with `doc_ids`.

    Source mixing emits repeated documents consecutively. Each run is encoded once, and anything the
    caller derives before `explode_runs` is also computed once. Runs never span Arrow batches, which
    bounds the length of `doc_ids`.
    """
    tokenizer = WordTokenizer(tokenizer_path)

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            map(_collapse_runs, filter(len, batches)), _TRIE_BYTES
        ):
            words, word_indices, offsets = dictionary_encode_words(batch["text"])
            encodings = tokenizer.encode_words(words)
            for chunk in slice_batches([batch], _OUTPUT_BYTES):
                chunk_offsets = offsets[: len(chunk) + 1]
                offsets = offsets[len(chunk) :]
                ids_by_word = encodings.take(
                    word_indices[chunk_offsets[0] : chunk_offsets[-1]]
                )
                ids = pa.ListArray.from_arrays(
                    ids_by_word.offsets.take(chunk_offsets - chunk_offsets[0]),
                    ids_by_word.values,
                )
                decoded = {"decoded": tokenizer.decode(ids)} if round_trip else {}
                yield pa.record_batch(
                    {"doc_ids": chunk["doc_ids"], "ids": ids, **decoded}
                )

    schema = "doc_ids array<long>, ids array<int>"
    return select_texts(docs).mapInArrow(
        encode, f"{schema}, decoded string" if round_trip else schema
    )


def explode_runs(runs: DataFrame) -> DataFrame:
    """Explode `doc_ids` into one row per `doc_id`, keeping the other columns."""
    return runs.select(
        F.explode("doc_ids").alias("doc_id"), *runs.drop("doc_ids").columns
    )


def _collapse_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"]
    run_starts = np.flatnonzero(np.append(True, pc.not_equal(texts[1:], texts[:-1])))
    doc_ids = pa.ListArray.from_arrays(
        np.append(run_starts, len(batch)), batch["doc_id"]
    )
    return pa.record_batch({"doc_ids": doc_ids, "text": texts.take(run_starts)})


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` into space-separated tokens, returning `doc_id` and `decoded`.

    Null and out-of-vocabulary ids are skipped; a null list is treated as empty.
    """
    tokenizer = WordTokenizer(tokenizer_path)
    vocab_size = len(tokenizer.spellings)

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = tokenizer.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    valid_ids = F.filter(
        F.coalesce("ids", F.array()), lambda token: token.between(0, vocab_size - 1)
    )
    return encoded_docs.select(
        F.col("doc_id").cast("long"), valid_ids.alias("ids")
    ).mapInArrow(decode, "doc_id long, decoded string")


class WordTokenizer:
    """Pre-tokenizes words into pieces and BPE-encodes them using the rules in a tokenizer file."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        hf_tokenizer = Tokenizer.from_str(content)
        normalizer_types = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        if (
            not config["model"].get("end_of_word_suffix")
            or normalizer_types != _NORMALIZERS
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE with an end-of-word suffix."
            )
        self.spellings = pa.array(
            map(hf_tokenizer.id_to_token, range(hf_tokenizer.get_vocab_size()))
        )
        self._merges = MergeRules(config["model"])
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._piece = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._specials = {
            token["content"]: (token["id"],) for token in config["added_tokens"]
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Words must not contain whitespace."""
        pieces = [self._pieces(word) for word in words]
        flat_pieces = list(itertools.chain.from_iterable(pieces))
        encoded = self._specials | dict(
            self._merges.encode(set(flat_pieces) - self._specials.keys())
        )
        ids_by_piece = pa.array(
            [encoded[piece] for piece in flat_pieces], pa.list_(pa.int32())
        )
        word_offsets = np.cumsum([0, *map(len, pieces)])
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(word_offsets), ids_by_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        tokens = pa.ListArray.from_arrays(ids.offsets, self.spellings.take(ids.values))
        return pc.binary_join(tokens, " ")

    def _pieces(self, word: str) -> tuple[bytes | str, ...]:
        """Pre-tokenize a word into normalized UTF-8 pieces and unmodified special tokens.

        Merges never cross piece boundaries.
        """
        if not (_NON_LATIN_PATTERN.search(word) or self._special.search(word)):
            return tuple(map(str.encode, self._piece.findall(word.lower())))
        # The Unicode version matters here, so use the file's own normalizer and pre-tokenizer.
        pieces = []
        for part in self._special.split(word):
            if part in self._specials:
                pieces.append(part)
            else:
                pre_tokens = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                pieces += [_token_to_bytes(piece) for piece, _ in pre_tokens]
        return tuple(pieces)


class MergeRules:
    """BPE merge rules. Each merged token must come from exactly one merge of earlier tokens."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._size = len(vocab)
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_at = [-1] * self._size
        self._halves: dict[int, tuple[int, int]] = {}
        self._apart: dict[int, bool] = {}
        unreachable = set()
        for rank, (left, right) in enumerate(model["merges"]):
            token = vocab[left + right]
            pair = (vocab[left], vocab[right])
            if token in self._halves:
                raise ValueError(f"Two merges make the token {left + right!r}.")
            if unreachable.intersection(pair) or not self._stay_apart(
                *pair, until=rank
            ):
                unreachable.add(token)
            self._ranks[pair], self._made_at[token], self._halves[token] = (
                rank,
                rank,
                pair,
            )
        self._inner: dict[bytes, int] = {}
        self._final: dict[bytes, int] = {}
        for token_str, token in vocab.items():
            if token not in unreachable:
                lookup = self._final if token_str.endswith(suffix) else self._inner
                lookup[_token_to_bytes(token_str.removesuffix(suffix))] = token

    def encode(
        self, pieces: Iterable[bytes]
    ) -> Iterator[tuple[bytes, tuple[int, ...]]]:
        """Yield each piece with its token ids. Pieces must be distinct and non-empty."""
        if len(self._apart) > _MAX_CACHED_PAIRS:
            self._apart.clear()
        inner_tokens = self._inner
        final_tokens = self._final
        pair_cache = self._apart
        vocab_size = self._size
        # For each node on the current path: its prefix's last token and that token's start offset.
        last_tokens, token_starts = [-1], [0]
        for depth, piece in _iter_trie_branches(pieces):
            del last_tokens[depth + 1 :], token_starts[depth + 1 :]
            length = len(piece)
            for end in range(depth + 1, length + 1):
                lookup = final_tokens if end == length else inner_tokens
                for start in range(end - 1, -1, -1):
                    token = lookup.get(piece[start:end])
                    if token is None:
                        continue
                    if not start:
                        break
                    is_compatible = pair_cache.get(
                        pair_key := last_tokens[start] * vocab_size + token
                    )
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_key] = self._stay_apart(
                            last_tokens[start], token
                        )
                    if is_compatible:
                        break
                last_tokens.append(token)
                token_starts.append(start)
            reversed_tokens = []
            while length:
                reversed_tokens.append(last_tokens[length])
                length = token_starts[length]
            yield piece, tuple(reversed_tokens[::-1])

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked before `until` crosses the boundary of adjacent tokens.

        Undoing their merges in reverse order visits each pair that was adjacent at the boundary,
        along with the rank at which it was replaced. Equal-rank merges apply left to right.
        """
        while self._ranks.get((left, right), math.inf) >= until:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                until, left = left_rank, self._halves[left][1]
            elif right_rank >= 0:
                until = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def _iter_trie_branches(pieces: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Traverse the trie of pieces depth first, yielding each branching depth and piece.

    In sorted order, a piece always branches off the previous path, so only that path is stored.
    A piece's last byte carries the end-of-word marker, so it is a leaf and is never shared.
    """
    path = b""
    for piece in sorted(pieces):
        prefix, depth = piece[:-1], 0
        for path_byte, prefix_byte in zip(path, prefix, strict=False):
            if path_byte != prefix_byte:
                break
            depth += 1
        yield depth, piece
        path = prefix


def _build_byte_decoder() -> dict[str, int]:
    """Build the character-to-byte mapping for a byte-level vocabulary.

    Printable bytes keep their own code point; the rest are assigned code points from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(non_printable)
    }


_BYTE_DECODER = _build_byte_decoder()


def _token_to_bytes(token_str: str) -> bytes:
    return bytes(map(_BYTE_DECODER.__getitem__, token_str))
