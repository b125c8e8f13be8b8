"""Declarative validation rules. Rows that fail a rule are flagged, never dropped."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A validation rule. A row fails when `broken` is true and passes when it is false or null."""

    message: str
    broken: Column


def flag_missing(column: str) -> Rule:
    """Require `column` to be non-null."""
    return Rule(f"Missing {column}", F.col(column).isNull())


def date_sequence_rule(earlier: Column, later: Column) -> Rule:
    """Require that `later` does not precede `earlier`."""
    return Rule("Invalid date sequence", later < earlier)


def allowed_values_rule(
    column: str, allowed_values: Collection[str], message: str
) -> Rule:
    """Require `column` to exactly match one of `allowed_values`. Nulls fail."""
    return Rule(message, F.col(column).isNull() | ~F.col(column).isin(*allowed_values))


def range_rule(column: str, min_value: float, max_value: float) -> Rule:
    """Require `column` to be between `min_value` and `max_value`, inclusive. Nulls pass."""
    return Rule(f"Invalid {column}", ~F.col(column).between(min_value, max_value))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `rdl_is_valid` and `rdl_validation_errors`, the failed rules' messages in rule order."""
    messages = [F.when(rule.broken, f"{rule.message}; ") for rule in rules]
    errors = F.concat_ws("", *messages)
    return df.withColumns(
        {"rdl_is_valid": errors == "", "rdl_validation_errors": errors}
    )


def row_completeness(columns: Sequence[str]) -> Column:
    """Return the fraction of `columns` that are non-null in each row, from 0 to 1."""
    return sum(F.col(name).isNotNull().cast("int") for name in columns) / len(columns)
