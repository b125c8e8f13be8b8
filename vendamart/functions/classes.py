"""Map values to category labels using small static mappings."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def map_to_group(value: Column, groups: Mapping[str, Collection]) -> Column:
    """Return the name of the group containing `value`, or null if there is none."""
    return first_matching_label(
        {name: value.isin(*members) for name, members in groups.items()}
    )


def bucketize(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the bucket label for a positive value, given ascending, inclusive upper bounds.

    Null, zero and negative values return null.
    """
    conditions = {label: value <= bound for label, bound in upper_bounds.items()}
    return F.when(value > 0, first_matching_label(conditions))
