"""Tests for conversation repair. All conversations are synthetic and deliberately malformed."""

from __future__ import annotations

import heapq
import itertools
import random
import re

import pytest
import regex

from tests.llm.support import (
    make_conversations_df,
    group_sorted_turns,
    to_sorted_tuples,
    sha256,
)
from tests.support import rows_of
from vendamart.llm import structure_repair
from vendamart.llm.queries import repair_report
from vendamart.llm.structure_repair import FAULTS, EditCosts, repair_conversations

VALID_ROLE_PATTERN = regex.compile("(s?(ua)+)?")


def detect_turn_fault(turns: list[tuple], idx: int) -> str | None:
    non_whitespace = re.findall(r"[^\x20\x09-\x0D]", turns[idx][2])
    if not non_whitespace:
        return "blank"
    if turns[idx][1:] in [turn[1:] for turn in turns[:idx]]:
        return "duplicate"
    return None if non_whitespace[-1] in ".!?" else "truncated"


def brute_force_min_cost_repair(
    turns: list[tuple], faults: list
) -> tuple[int, str, tuple]:
    """Search edit scripts in (cost, script) order, validating with VALID_ROLE_PATTERN only."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_script, idx, role_codes, lines = heapq.heappop(heap)
        if idx == len(turns) and VALID_ROLE_PATTERN.fullmatch(role_codes):
            return cost, edit_script, lines
        if (
            not VALID_ROLE_PATTERN.fullmatch(role_codes, partial=True)
            or (idx, role_codes[-1:]) in visited
        ):
            continue
        visited.add((idx, role_codes[-1:]))
        candidate_edits = [("I", 5, role, "") for role in ("user", "assistant")]
        if idx < len(turns):
            heapq.heappush(
                heap, (cost + 2, edit_script + "D", idx + 1, role_codes, lines)
            )
        if idx < len(turns) and faults[idx] in (None, "truncated"):
            (_, role, text), penalty = turns[idx], 5 * bool(faults[idx])
            candidate_edits += [("K", penalty, role, text)]
            candidate_edits += [
                ("R", 1 + penalty, new_role, text) for new_role in ("user", "assistant")
            ]
        for edit, edit_cost, role, text in candidate_edits:
            next_output = (role_codes + (role[:1] or "?"), (*lines, f"{role}:{text}"))
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    idx + (edit != "I"),
                    *next_output,
                ),
            )


def plain_repair(conv_id: int, turns: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, *_ in turns if turn is not None}
    num_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    faults = [detect_turn_fault(turns, idx) for idx in range(len(turns))]
    transitions = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(turns)]
    num_invalid = sum(
        transition not in ("su", "ua", "au") for transition in transitions
    )
    cost, edit_script, lines = brute_force_min_cost_repair(turns, faults)
    return (
        conv_id,
        num_missing,
        *map(faults.count, FAULTS),
        num_invalid,
        cost,
        edit_script,
        sha256("\n".join(lines)),
    )


def assert_equals_brute_force(spark, rows, **options):
    input_df = make_conversations_df(spark, rows)
    expected = itertools.starmap(plain_repair, group_sorted_turns(rows).items())
    assert to_sorted_tuples(
        repair_report(repair_conversations(input_df, **options), input_df)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("chunk_rows", [1, 3, 256])
def test_repairs_match_brute_force_across_chunk_sizes(spark, chunk_rows):
    choice = random.Random(7).choice
    roles = ["user", "assistant"] * 3 + ["system", "tool", "agent"]
    rows = [
        (
            conv_id,
            turn + turn // 5,
            choice(roles),
            choice([f"{turn}."] * 5 + ["", "cut", "Again!\n"]),
        )
        for conv_id in range(500)
        for turn in range(choice([1, 2, 3, 4, 5, 6, 9, 40]))
    ]
    assert_equals_brute_force(spark, rows, chunk_rows=chunk_rows)


def test_pass_count_is_bounded_for_non_converging_rows(spark, monkeypatch):
    # Each row's repaired role (user or assistant) depends on the last row of its conversation.
    rows = [
        (length, turn, "tool", f"{turn}.")
        for length in (600, 601)
        for turn in range(length)
    ]
    rows += [(0, turn, "user", "Same.") for turn in range(600)] + [
        (0, 600, "assistant", "Yes.")
    ]
    calls = []
    original_unsettled = structure_repair._unsettled
    monkeypatch.setattr(
        structure_repair,
        "_unsettled",
        lambda c: calls.append(c) or original_unsettled(c),
    )
    assert_equals_brute_force(spark, rows, chunk_rows=5)
    assert 1 < len(calls) <= 5


def test_long_conversation_with_duplicate_null_and_missing_turn_numbers(spark):
    choice = random.Random(8).choice
    roles = ["user", "assistant"] * 3 + ["system", "", "\n", "🙂"]
    turns = [None] * 300 + [i // 7 * 3 for i in range(900)] + [5000] * 600
    rows = [
        (1, turn, choice(roles), choice([f"{n}.", str(n), "No!"]))
        for n, turn in enumerate(turns)
    ]
    assert_equals_brute_force(spark, rows, chunk_rows=100)


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (1, None, "user", " \t\n"),
        (2, None, "user", "Hi\xa0"),
    ]
    rows += [
        (2, 0, None, "Who?"),
        (2, 0, "assistant", "Me.\x0b"),
        (2, 0, "assistant", "Me.\x0b"),
    ]
    rows += [(3, -5, "User", "long " * 300_000 + "."), (3, 2**40, "assistant", "🙂!")]
    rows += [(4, 0, "system", "Alone."), (None, 0, "user", "Lost.")]
    assert_equals_brute_force(spark, rows)


def test_empty_table(spark):
    assert_equals_brute_force(spark, [])


def test_low_insert_cost_fills_gaps_and_completes_conversations(spark):
    rows = [(1, 0, "user", "One?"), (1, 2, "user", "Two?"), (2, 0, "system", "Alone.")]
    costs = EditCosts(rerole=9, delete=9, insert=1)
    edits_df = repair_conversations(
        make_conversations_df(spark, rows), costs, chunk_rows=1
    )
    assert rows_of(
        edits_df.orderBy("conv_id", "step"), "edit", "role", "text", "turn"
    ) == [
        ("K", "user", "One?", 0),
        ("I", "assistant", "", None),
        ("K", "user", "Two?", 2),
        ("I", "assistant", "", None),
        ("K", "system", "Alone.", 0),
        ("I", "user", "", None),
        ("I", "assistant", "", None),
    ]
