"""Convert chat records in various layouts to a single training format with a loss mask.

A JSON record's fingerprint is the hash of its nested field paths. The fingerprint selects a
declarative `RecordLayout`, which defines how to extract the turns. Canonical turns are rendered as

    <|user|>
    Hello</s>

with every control string in a role or text escaped with a backslash, so that content cannot be
mistaken for a turn boundary and the output can be parsed back losslessly.

A long conversation may span several records, numbered by `part`; a record with a null `part` is a
complete conversation. Records are formatted independently, and concatenating the formatted parts in
order gives the formatted conversation, so a conversation never has to be collected in memory.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vendamart.llm.batches import slice_batches
from vendamart.llm.corpus import sha256, text_or_empty
from vendamart.operators.joins import find_orphans, semi_join
from vendamart.runtime import materialize, materialize_with_metrics

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# The template's delimiters, plus strings that common tokenizers treat as control tokens.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
TRAINED_ROLE = "assistant"

_SLICE_BYTES = 2**22
_LAST_PART = 2**63 - 1
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_NEEDS_ESCAPE = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)]
    )
)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")

type Turn = tuple[str, str]


@dataclass(frozen=True)
class FixedRoleTurn:
    """Extracts one turn with a fixed role by joining the fields at `paths` with a blank line.

    Yields no turn if the record has none of the fields.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Any) -> Iterator[Turn]:
        if values := [
            value for path in self.paths for value in _get_values_at_path(record, path)
        ]:
            yield self.role, "\n\n".join(filter(None, map(_as_text, values)))


@dataclass(frozen=True)
class Each:
    """Extracts one turn per item at `path`. `role` and `text` are paths relative to the item."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Any) -> Iterator[Turn]:
        for item in _get_values_at_path(record, self.path):
            role, text = (
                _as_text(_get_values_at_path(item, path))
                for path in (self.role, self.text)
            )
            yield self.role_names.get(role, role), text


@dataclass(frozen=True)
class RecordLayout:
    """Matches records that have every field path in `needs`. `steps` extract the turns in order."""

    name: str
    needs: tuple[str, ...]
    steps: tuple[FixedRoleTurn | Each, ...]


_SYSTEM = FixedRoleTurn("system", ("system",))
LAYOUTS = (
    RecordLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        (_SYSTEM, Each("messages[]", "role", "content")),
    ),
    RecordLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM,
            Each(
                "conversations[]",
                "from",
                "value",
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    RecordLayout(
        "content_parts",
        ("contents[].role", "contents[].parts[].text"),
        (Each("contents[]", "role", "parts[].text", {"model": "assistant"}),),
    ),
    RecordLayout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
    ),
    RecordLayout(
        "prompt",
        ("prompt", "completion"),
        (
            _SYSTEM,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
    ),
)


def format_chats(
    records_df: DataFrame, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Format rows of `conv_id`, `part` and a JSON `record` using the first matching layout.

    Returns one row per record with `conv_id`, `part`, `fingerprint`, `layout`, the canonical
    `turns`, the `formatted` text, and `loss_spans`: its code point ranges of assistant text.

    A null role or text becomes an empty string. Null, malformed or unmatched records get a null
    `layout` and no turns; group these rows by `fingerprint` to find missing layouts.
    Duplicate rows and rows with a null id are formatted normally; extra columns are ignored.
    Invalid UTF-8 is replaced with U+FFFD. Run time is linear in the record length.
    """

    def format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            converted = _convert_records(batch["text"].to_pylist(), layouts)
            fingerprints, layout_names, turns = zip(*converted, strict=True)
            formatted, spans = zip(*map(_render_turns, turns), strict=True)
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"],
                    "part": batch["part"],
                    "fingerprint": pa.array(fingerprints, pa.string()),
                    "layout": pa.array(layout_names, pa.string()),
                    "turns": pa.array(turns, _TURNS_TYPE),
                    "formatted": pa.array(formatted, pa.string()),
                    "loss_spans": pa.array(spans, _SPANS_TYPE),
                }
            )

    id_cols = (F.col(name).cast("long") for name in ("conv_id", "part"))
    return records_df.select(
        *id_cols, text_or_empty("record").alias("text")
    ).mapInArrow(
        format_batches,
        "conv_id long, part long, fingerprint string, layout string, "
        "turns array<struct<role: string, text: string>>, "
        "formatted string, loss_spans array<struct<start: int, end: int>>",
    )


def records_from_turns(turns_df: DataFrame, turns_per_record: int = 32) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into records for `format_chats`.

    Turns are sorted by number, nulls last, with ties broken by role and text. Duplicates are kept,
    and a null role or text becomes an empty string. `turns` holds the contents of each `record`: at
    most `turns_per_record` turns, however many share a number. Null ids form one conversation.
    """
    turn = F.expr(
        "struct(turn IS NULL, turn, coalesce(role, '') AS role, coalesce(text, '') AS content)"
    )
    sorted_turns = F.transform(
        F.sort_array(F.collect_list("turn")),
        lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")),
    )
    run_id = F.expr(f"coalesce(turn DIV {turns_per_record:d}, {_LAST_PART})")
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = F.struct("conv_id").alias("conversation")
    bucketed_df = turns_df.select(
        conversation_key, turn.alias("turn"), run_id.alias("run")
    )
    bounded_df = _split_oversized_runs(bucketed_df, turns_per_record)
    runs_df = bounded_df.select("conversation", "run").distinct()
    multipart_df = runs_df.groupBy("conversation").count().where("count > 1")
    parts_df = semi_join(runs_df, multipart_df, "conversation").withColumn(
        "part", F.col("run")
    )
    record = F.to_json(F.struct(F.col("turns").alias("messages")))
    return (
        bounded_df.groupBy("conversation", "run")
        .agg(sorted_turns.alias("turns"))
        .join(parts_df, ["conversation", "run"], "left")
        .select("conversation.conv_id", "part", "turns", record.alias("record"))
    )


def parse_chat(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns with `role` and `text`."""

    def parse_turn(raw_turn: Column) -> Column:
        fields = F.split(F.substr(raw_turn, F.lit(len(ROLE_START) + 1)), r"\|>\n", 2)
        return F.struct(
            _unescape(fields[0]).alias("role"), _unescape(fields[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, concatenated and unescaped."""
    segments = F.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return _unescape(F.concat_ws("", segments))


def audit_chats(chats_df: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and compute counts and checksums per conversation.

    A record with a null `part` yields its own row and is hashed before the shuffle. Numbered parts
    are sorted, with ties broken by text, and hashed incrementally, so memory use is bounded by one
    batch regardless of conversation length.
    """

    def hash_if_complete(name: str) -> Column:
        return F.when(F.col("part").isNull(), sha256(F.col(name))).otherwise(
            F.col(name)
        )

    parsed_df = chats_df.select(
        "conv_id",
        "part",
        parse_chat(F.col("formatted")).alias("turns"),
        extract_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return (
        parsed_df.withColumns(
            {"n_turns": F.size("turns"), "loss_chars": F.length("trained")}
        )
        .withColumn("text", F.concat_ws("", lines))
        .withColumns({name: hash_if_complete(name) for name in ("text", "trained")})
        .drop("turns")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "text")
        .mapInArrow(_audit_batches, from_arrow_schema(_AUDIT_SCHEMA))
    )


def _split_oversized_runs(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Rebucket a conversation by position instead of turn number if any run exceeds `max_turns`."""
    oversized_df = (
        turns_df.groupBy("conversation", "run")
        .count()
        .where(F.col("count") > max_turns)
    )
    split_keys_df, metrics = materialize_with_metrics(
        oversized_df.select("conversation").distinct()
    )
    if not metrics["rows"]:
        return turns_df
    # A global sort range-partitions the turns; `origin` lets it spread identical turns as well.
    rebucketed_df = materialize(
        semi_join(turns_df, split_keys_df, "conversation")
        .withColumn("origin", F.spark_partition_id())
        .orderBy("conversation", "turn", "origin")
        .selectExpr(
            "conversation",
            "turn",
            f"monotonically_increasing_id() DIV {max_turns:d} AS run",
        )
    )
    return find_orphans(turns_df, split_keys_df, "conversation").unionByName(
        rebucketed_df
    )


def _convert_records(
    records: Iterable[str], layouts: Sequence[RecordLayout]
) -> Iterator[tuple[str | None, str | None, list[Turn]]]:
    layout_cache: dict[str, RecordLayout | None] = {}
    for text in records:
        try:
            record = json.loads(text)
            paths = set(_field_paths(record))
        except (ValueError, RecursionError):
            yield None, None, []
            continue
        fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (x for x in layouts if paths.issuperset(x.needs)), None
            )
        layout = layout_cache[fingerprint]
        turns = (
            [turn for step in layout.steps for turn in step.turns(record)]
            if layout
            else []
        )
        yield fingerprint, layout and layout.name, turns


def _field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Yield nested field paths such as `messages[].role`, without values or list indices."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield (child_path := f"{path}.{name}" if path else name)
            yield from _field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _field_paths(child, f"{path}[]")


def _get_values_at_path(record: Any, path: str) -> list[Any]:
    values = [record]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        values = [
            value[name] for value in values if isinstance(value, dict) and name in value
        ]
        if name != segment:
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _as_text(value: Any) -> str:
    """Extract text from a string, list or content block, falling back to JSON serialization."""
    match value:
        case None:
            return ""
        case str():
            return _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
        case list():
            return "".join(map(_as_text, value))
        case {"text": text}:
            return _as_text(text)
    return json.dumps(value)


def _render_turns(turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Build the formatted text and its loss spans in a single pass over the turns."""
    segments, spans, offset = [], [], 0
    for role, text in turns:
        header = ROLE_START + _escape(role) + ROLE_END
        body = _escape(text)
        start = offset + len(header)
        if role == TRAINED_ROLE:
            spans.append((start, start + len(body)))
        segments += [header, body, TURN_END]
        offset = start + len(body) + len(TURN_END)
    return "".join(segments), spans


def _escape(text: str) -> str:
    """Insert a backslash after each backslash and after the first character of a control string."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def _audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_audit_rows() -> Iterator[dict]:
        rows = (
            row
            for batch in slice_batches(batches, _SLICE_BYTES)
            for row in batch.to_pylist()
        )
        grouped = itertools.groupby(
            rows, key=lambda row: (row["conv_id"], row["part"] is None)
        )
        for (conv_id, is_complete), group in grouped:
            for row in group if is_complete else [_hash_parts(conv_id, group)]:
                yield {
                    **row,
                    "turns_sha256": row["text"],
                    "loss_sha256": row["trained"],
                }

    for audit_rows in itertools.batched(iter_audit_rows(), 10_000):
        yield pa.RecordBatch.from_pylist(list(audit_rows), _AUDIT_SCHEMA)


def _hash_parts(conv_id: int | None, parts: Iterable[dict]) -> dict:
    hashers = {"text": hashlib.sha256(), "trained": hashlib.sha256()}
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
        for name in totals:
            totals[name] += part[name]
    return {
        "conv_id": conv_id,
        **totals,
        **{name: hashers[name].hexdigest() for name in hashers},
    }
