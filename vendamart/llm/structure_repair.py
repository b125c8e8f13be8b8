"""Repair conversations into strictly alternating turns using minimum-cost edits.

A valid conversation is either empty or an optional system turn followed by pairs of user and
assistant turns. Roles are encoded by their initials. The minimum-cost edit script is a shortest
path through the rows and the states of that grammar, found by a backward Viterbi pass.

The pass is parallelized using rank convergence (Maleki, Musuvathi and Mytkowicz, 2014):

1. Each chunk starts from a guessed cost vector. After a few rows the costs almost always depend
   on the guess only by a constant offset, which does not affect any decision.
2. A fix-up pass reruns each chunk from the vectors that its conversation's chunks actually produced,
   stopping once a run differs from the guessed run by a constant. Passes repeat until no new vector
   appears. Few vectors are possible, so even rows that never converge take only a few passes.
3. Propagation across chunk boundaries gives each chunk its true vector, and then its entry state.
4. The traceback picks the alphabetically first edit that is optimal under the backward costs.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendamart.llm.corpus import (
    shuffle_cleanup,
    map_partition_rows,
    map_sorted_partition_rows,
)
from vendamart.llm.turns import number_turns, turn_digest
from vendamart.operators.joins import skew_join
from vendamart.runtime import materialize, materialize_with_metrics

FAULTS = ("blank", "duplicate", "truncated")

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
# Maps each state to its expected role and next state.
_EXPECTED_TRANSITIONS = {
    _START: ("user", _AFTER_USER),
    _AFTER_SYSTEM: ("user", _AFTER_USER),
    _AFTER_USER: ("assistant", _AFTER_ASSISTANT),
    _AFTER_ASSISTANT: ("user", _AFTER_USER),
}
# Matches the first character of each illegal adjacent pair in a string of role initials.
_ILLEGAL_ROLE_PAIR = "(?s)(?!su|ua|au).(?=.)"
_WHITESPACE = " \t\n\v\f\r"
_CHUNK_KEY = ["conv_id", "chunk"]
# One edit per row, plus up to two insertions before it and, for the last row, two after it.
_STEPS_PER_ROW = 5
_SUMMED_STEPS = 256 * _STEPS_PER_ROW

# A row encoded for the search: its role initial and fault initial, with a dash if either is absent.
type Symbol = str
# The remaining cost from each state, relative to that of the start state.
type Vector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Positive edit costs. Keeping a row is free; `truncated` is added per retained truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class _Transition(NamedTuple):
    edit: str
    role: str | None
    cost: int
    state: int


def repair_conversations(
    rows: DataFrame, costs: EditCosts = EditCosts(), chunk_rows: int = 256
) -> DataFrame:
    """Return minimum-cost edits for rows of `conv_id`, `turn`, `role` and `text`, one row per edit.

    `edit` is K (keep), R (reassign role), D (delete) or I (insert), and `step` orders the edits in a
    conversation. Ties go to the script whose edit codes sort first. Each edit has its `cost`, the
    new `role` and `text`, and the source row's `position`, `turn`, `old_role` and `fault`. Inserted
    turns have empty text and nulls in those four columns. Non-D edits form the repaired conversation.

    A row's fault is the first that applies: blank, duplicate (same role and text as an earlier row)
    or truncated (not ending in `.`, `!` or `?`). The first two must be deleted. Rows are ordered by
    `number_turns`, so a null text is blank, a repeated row is a duplicate, and extra columns and
    rows without an id are ignored. Empty input gives no edits. `chunk_rows` does not affect results.
    """
    with shuffle_cleanup(rows.sparkSession):
        turns = number_turns(rows)
        scripts = _with_min_cost_scripts(_build_chunks(turns, chunk_rows), costs)
    # A shuffle hash join avoids sorting the texts. Scripts grow with the input, so don't broadcast.
    joined = turns.select("*", _chunk_index(chunk_rows)).join(
        scripts.hint("shuffle_hash"), _CHUNK_KEY
    )
    row_index = F.expr(f"int(position % {chunk_rows:d})")
    fault_initial = F.col("symbols")[row_index].substr(2, 1)
    fault = F.coalesce(
        *(F.when(fault_initial == name[0], name) for name in FAULTS)
    ).alias("fault")
    row_edits = F.posexplode(F.col("script")[row_index]).alias("nth", "move")
    source_columns = {
        "position": "position",
        "turn": "turn",
        "old_role": "role",
        "fault": "fault",
    }
    return joined.select(*turns.columns, fault, row_edits).selectExpr(
        "conv_id",
        f"position * {_STEPS_PER_ROW} + nth AS step",
        "move.edit",
        "move.cost",
        "coalesce(move.role, role) AS role",
        "if(move.edit = 'I', '', text) AS text",
        *(
            f"if(move.edit = 'I', NULL, {column}) AS {name}"
            for name, column in source_columns.items()
        ),
    )


def repair_summary(edits: DataFrame) -> DataFrame:
    """Return each conversation's fault counts, total edit `cost` and `audit` string.

    `gaps` counts missing turn numbers and `illegal` counts illegal adjacent role pairs; each fault
    also has its own count. `audit` concatenates the edit codes in order.
    """

    def concat_ordered(order_col: str, value_col: str) -> Column:
        return F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
        )

    blocks = (
        edits.withColumn("initial", _role_initial("old_role"))
        .groupBy("conv_id", F.expr(f"step DIV {_SUMMED_STEPS} AS block"))
        .agg(
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            F.size(F.collect_set("turn")).alias("turns"),
            *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
            concat_ordered("step", "initial").alias("initials"),
            F.sum("cost").alias("cost"),
            concat_ordered("step", "edit").alias("audit"),
        )
    )
    # Each block only needs the last turn number and last role of the previous block.
    block_window = Window.partitionBy("conv_id").orderBy("block")
    initials = F.concat_ws(
        "", F.right(F.lag("initials").over(block_window), F.lit(1)), "initials"
    )
    cross_block_columns = {
        "continues_turn": F.lag("last_turn").over(block_window) == F.col("first_turn"),
        "illegal": F.regexp_count(initials, F.lit(_ILLEGAL_ROLE_PAIR)),
    }
    distinct_turns = F.sum("turns") - F.count_if("continues_turn")
    return (
        blocks.withColumns(cross_block_columns)
        .groupBy("conv_id")
        .agg(
            F.zeroifnull(
                F.max("last_turn") - F.min("first_turn") + 1 - distinct_turns
            ).alias("gaps"),
            *(F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")),
            concat_ordered("block", "audit").alias("audit"),
        )
    )


def _role_initial(role: str) -> Column:
    return F.rpad(role, 1, "-")


def _chunk_index(chunk_rows: int) -> Column:
    return F.expr(f"position DIV {chunk_rows:d} AS chunk")


def _build_chunks(turns: DataFrame, chunk_rows: int) -> DataFrame:
    """Group turns into chunks and encode each chunk's rows as `symbols`.

    Duplicates are aggregated to the position of their first occurrence, which is sent to its chunk.
    All other rows in the chunk are duplicates, so no self-join is needed, however many there are.
    """
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    text_fault = (
        F.when(last_char.isin(".", "!", "?"), "-")
        .when(last_char == "", "b")
        .otherwise("t")
    )
    row = F.struct(
        "position", _role_initial("role").alias("initial"), text_fault.alias("fault")
    )
    first_occurrences = turns.groupBy("conv_id", turn_digest()).agg(
        F.min("position").alias("position")
    )

    def to_symbol(row: Column) -> Column:
        is_duplicate = (row["fault"] != "b") & ~F.array_contains(
            "firsts", row["position"]
        )
        return F.concat(
            row["initial"], F.when(is_duplicate, "d").otherwise(row["fault"])
        )

    return (
        turns.select("conv_id", "position", row.alias("row"))
        .unionByName(
            first_occurrences.select("conv_id", "position"), allowMissingColumns=True
        )
        .groupBy("conv_id", _chunk_index(chunk_rows))
        .agg(
            F.sort_array(F.collect_list("row")).alias("rows"),
            F.collect_list(F.when(F.col("row").isNull(), F.col("position"))).alias(
                "firsts"
            ),
        )
        .select(*_CHUNK_KEY, F.transform("rows", to_symbol).alias("symbols"))
    )


def _with_min_cost_scripts(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add a `script` column listing the minimum-cost edits for each row in the chunk."""
    chunks = _with_cost_vectors(chunks, costs)
    end_vectors = _propagate_across_chunks(
        chunks.filter("chunk > 0"), "reaches", -1, _EditSearch(costs).final
    )
    traces = materialize(
        _trace_edit_scripts(chunks.join(end_vectors, _CHUNK_KEY, "left"), costs)
    )
    entry_states = _propagate_across_chunks(
        traces.filter("NOT closes"), "exits", 1, (_START,)
    )
    script = F.col("scripts")[F.coalesce(F.col("incoming")[0], F.lit(_START))]
    return traces.join(entry_states, _CHUNK_KEY, "left").select(
        *_CHUNK_KEY, "symbols", script.alias("script")
    )


def _with_cost_vectors(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add `reaches`: pairs of cost vectors, after the chunk's last row and before its first."""

    def compute_vectors(rows: Iterable[tuple]) -> Iterator[tuple]:
        search = _EditSearch(costs)
        for *chunk_key, symbols, end_vectors in rows:
            guessed = search.backward(symbols, search.final)
            corrected = [
                (end, search.fix_up(symbols, tuple(end), guessed))
                for end in end_vectors or ()
            ]
            yield *chunk_key, symbols, [(search.final, guessed[0]), *corrected]

    def run_pass(df: DataFrame) -> DataFrame:
        schema = f"{chunks.schema.toDDL()}, reaches array<array<array<int>>>"
        return map_partition_rows(
            df.select(*_CHUNK_KEY, "symbols", "ends"), compute_vectors, schema
        )

    current = materialize(
        run_pass(chunks.withColumn("ends", F.lit(None).cast("array<int>")))
    )
    while True:
        unconverged, metrics = materialize_with_metrics(_unsettled(current))
        if not metrics["rows"]:
            return current
        joined = skew_join(current, unconverged, "conv_id", "left")
        converged = joined.filter("ends IS NULL").drop("ends")
        current = materialize(
            converged.unionByName(run_pass(joined.filter("ends IS NOT NULL")))
        )


def _unsettled(chunks: DataFrame) -> DataFrame:
    """Return conversations where a chunk produced an untried vector, with all candidate vectors."""
    return (
        chunks.filter("chunk > 0")
        .select("conv_id", F.explode("reaches").alias("pair"))
        .groupBy("conv_id")
        .agg(
            F.expr("collect_set(pair[0]) AS tried"),
            F.expr("collect_set(pair[1]) AS reached"),
        )
        .filter("size(array_except(reached, tried)) > 0")
        .selectExpr("conv_id", "array_union(tried, reached) AS ends")
    )


def _trace_edit_scripts(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each chunk's edit script and exit state for every possible entry state.

    A chunk with no `incoming` vector is the last one and also terminates the conversation.
    """

    def trace_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        search = _EditSearch(costs)
        for conv_id, chunk, symbols, end in rows:
            vectors = search.backward(symbols, tuple(end or search.final))
            states, is_last_chunk = _STATES if chunk else [_START], end is None
            traces = [
                search.trace(symbols, vectors, state, is_last_chunk) for state in states
            ]
            exits = [
                ([state], [exit_state])
                for state, (_, exit_state) in zip(states, traces, strict=True)
            ]
            yield conv_id, chunk, symbols, is_last_chunk, [
                script for script, _ in traces
            ], exits

    return map_partition_rows(
        chunks.select(*_CHUNK_KEY, "symbols", "incoming"),
        trace_partition,
        "conv_id long, chunk long, symbols array<string>, closes boolean, "
        "scripts array<array<array<struct<edit: string, role: string, cost: long>>>>, "
        "exits array<array<array<int>>>",
    )


def _propagate_across_chunks(
    chunks: DataFrame, pairs_col: str, direction: int, first: tuple[int, ...]
) -> DataFrame:
    """Compute `incoming` values by propagating `first` through the input/output pairs in `pairs_col`.

    `chunks` holds the chunks that have a neighbour in `direction`. Only a few integers per chunk
    boundary are processed sequentially; the turns themselves are not shuffled.
    """

    def propagate(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, conversation in itertools.groupby(rows, key=lambda row: row[0]):
            value = list(first)
            for conv_id, chunk, pairs in conversation:
                value = next(
                    outgoing for incoming, outgoing in pairs if incoming == value
                )
                yield conv_id, chunk + direction, value

    boundaries = chunks.select(*_CHUNK_KEY, pairs_col)
    order = [F.col("chunk") * direction]
    schema = "conv_id long, chunk long, incoming array<int>"
    return materialize(
        map_sorted_partition_rows(boundaries, ["conv_id"], order, propagate, schema)
    )


class _EditSearch:
    """The Viterbi recurrence over one chunk. There are few distinct steps, so they are memoized."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._step = functools.cache(self._work_out_step)
        # Cost of the insertions needed to end the conversation from each state.
        self.final: Vector = (0, 2 * costs.insert, costs.insert, 0)

    def backward(self, symbols: list[Symbol], end: Vector) -> list[Vector]:
        """Return the cost vector before each row, followed by `end`."""
        vectors = [end]
        for symbol in reversed(symbols):
            vectors.append(self._step(symbol, vectors[-1])[0])
        return vectors[::-1]

    def fix_up(
        self, symbols: list[Symbol], vector: Vector, guessed: list[Vector]
    ) -> Vector:
        """Return the start vector for a new end `vector`, stopping on convergence with `guessed`."""
        row_index = len(symbols)
        while row_index and vector != guessed[row_index]:
            row_index -= 1
            vector = self._step(symbols[row_index], vector)[0]
        return guessed[0] if row_index else vector

    def trace(
        self,
        symbols: list[Symbol],
        vectors: list[Vector],
        state: int,
        is_last_chunk: bool,
    ) -> tuple[list[list[tuple]], int]:
        """Return each row's edits as (edit code, new role, cost) tuples, and the exit state."""
        script = []
        for symbol, after in zip(symbols, vectors[1:], strict=True):
            best = self._step(symbol, after)[1]
            moves = [best[state]]
            while moves[-1].edit == "I":
                moves.append(best[moves[-1].state])
            script.append(moves)
            state = moves[-1].state
        while is_last_chunk and self.final[state]:
            script[-1].append(move := self._insertion(state))
            state = move.state
        return [
            [(move.edit, move.role, move.cost) for move in moves] for moves in script
        ], state

    def _work_out_step(
        self, symbol: Symbol, after: Vector
    ) -> tuple[Vector, list[_Transition]]:
        """Return the vector before a row and each state's best move, breaking ties by edit code."""
        best = [
            min(
                (move.cost + after[move.state], move)
                for move in self._moves(symbol, state)
            )
            for state in _STATES
        ]
        # Two rounds suffice: a third consecutive insertion would return to the state after the first.
        for state in [*_STATES] * 2:
            move = self._insertion(state)
            best[state] = min(best[state], (move.cost + best[move.state][0], move))
        return tuple(cost - best[0][0] for cost, _ in best), [move for _, move in best]

    def _moves(self, symbol: Symbol, state: int) -> Iterator[_Transition]:
        (role_initial, fault), (expected_role, next_state) = (
            symbol,
            _EXPECTED_TRANSITIONS[state],
        )
        yield _Transition("D", None, self._costs.delete, state)
        if fault in "bd":
            return
        penalty = self._costs.truncated if fault == "t" else 0
        yield _Transition("R", expected_role, self._costs.rerole + penalty, next_state)
        if role_initial == expected_role[0]:
            yield _Transition("K", None, penalty, next_state)
        if role_initial == "s" and state == _START:
            yield _Transition("K", None, penalty, _AFTER_SYSTEM)

    def _insertion(self, state: int) -> _Transition:
        expected_role, next_state = _EXPECTED_TRANSITIONS[state]
        return _Transition("I", expected_role, self._costs.insert, next_state)
