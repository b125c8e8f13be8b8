"""Join helpers for skewed keys.

No broadcast hints are used: Spark broadcasts a side only when its size is known to be
under the session's threshold, and shuffles otherwise.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "_found"
_ROUTE = "_route"
_VALUES = "_values"


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no later
    step reuses the join's partitioning. Deduplicating a side on the key just before, or joining on
    it again, silently disables this. Adding a temporary hash of the key to the join keys forces
    dedicated shuffles for the join.

    AQE splits either side of an inner join, but only the left otherwise; see `skew_left_join`.
    Use a plain join when both sides are unique on the key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = _routing_hash(*keys)
    joined = left.withColumn(_ROUTE, key_hash).join(
        right.withColumn(_ROUTE, key_hash), [_ROUTE, *keys], how
    )
    return joined.drop(_ROUTE)


def _routing_hash(*keys: str) -> Column:
    """Hash the keys to 16 bits, enough to speed up the join's sort with little shuffle overhead."""
    return F.xxhash64(*keys).bitwiseAND(0xFFFF)


def skew_left_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left join with a skewed right side, which AQE would not normally split.

    Matched rows come from an inner join, which AQE does split. `left` should be unique on the key.
    If its key is known to be non-null, it is computed and shuffled once for both union branches.
    """
    keys = [_ROUTE, on]
    left, right = (side.withColumn(_ROUTE, _routing_hash(on)) for side in (left, right))
    right_keys = right.select(*keys).distinct().withColumn(_FOUND, F.lit(True))
    # An anti join would be pushed below the routing hash projection and need an extra shuffle.
    unmatched = (
        left.join(right_keys, keys, "left").filter(F.isnull(_FOUND)).drop(_FOUND)
    )
    return (
        left.join(right, keys)
        .unionByName(unmatched, allowMissingColumns=True)
        .drop(_ROUTE)
    )


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the `left` rows whose key exists in `right`, which should be unique on the key."""
    return skew_join(left, right, on, "left_semi")


def find_orphans(
    child: DataFrame, parent: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the child rows with no matching parent row. Null keys never match."""
    return skew_join(child, parent, on, "left_anti")


def null_safe_semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the `left` rows with a null-safe match on all columns of `right`."""
    return _join_on_all_columns(left, right, "left_semi")


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the `left` rows that `null_safe_semi_join` excludes."""
    return _join_on_all_columns(left, right, "left_anti")


def _join_on_all_columns(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    # Cast to the left side's types: equal numbers of different types hash differently.
    cast_columns = (
        F.col(name).cast(left.schema[name].dataType).alias(name)
        for name in right.columns
    )
    right_keys = right.select(F.struct(*cast_columns).alias(_VALUES))
    # Don't cast this side: once optimized away, the cast would add column comments to the struct's
    # type, and Spark then fails to push the join through a union.
    keyed_left = left.withColumn(_VALUES, F.struct(*right.columns))
    return skew_join(keyed_left, right_keys, _VALUES, how).drop(_VALUES)


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Return the `batch` rows with no null-safe key match in a much larger `history`.

    An anti join can broadcast only its right side. Filtering the history to the batch's keys first
    lets a small batch be checked without shuffling the history.
    """
    return exclude_keys(batch, _join_on_keys(history, batch, keys, "left_semi"), keys)


def exclude_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Return the `left` rows with no null-safe key match in `right`."""
    return _join_on_keys(left, right, keys, "left_anti")


def flag_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str | Column], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` marking the `left` rows with a null-safe key match in `right`."""
    return (
        _join_on_keys(left, right, keys, "left")
        .withColumn(flag_column, F.isnotnull(_FOUND))
        .drop(_FOUND)
    )


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str | Column], how: str
) -> DataFrame:
    key_exprs = [F.col(key) if isinstance(key, str) else key for key in keys]
    aliases = [f"_{how}_{i}" for i in range(len(key_exprs))]
    conditions = [
        expr.eqNullSafe(F.col(alias))
        for expr, alias in zip(key_exprs, aliases, strict=True)
    ]
    right_keys = (
        right.select(*key_exprs)
        .toDF(*aliases)
        .distinct()
        .withColumn(_FOUND, F.lit(True))
    )
    return left.join(right_keys, conditions, how).drop(*aliases)


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, date_column: str, value_column: str
) -> DataFrame:
    """Add the latest non-null `value_column` in `history` for each row's key, as of its date.

    The date is inclusive, and `history` has one row per key and date. The requested dates are
    merged into it, so each window partition holds at most one row per calendar day regardless of
    key skew, and the result is joined back with an equi-join.
    """
    timeline = history.unionByName(
        df.select(key, date_column), allowMissingColumns=True
    )
    latest_value = F.last(F.max(value_column), ignorenulls=True).over(
        Window.partitionBy(key).orderBy(date_column)
    )
    as_of_values = timeline.groupBy(key, date_column).agg(
        latest_value.alias(value_column)
    )
    return skew_join(df, as_of_values, [key, date_column], "left")


def flag_present(
    child: DataFrame, parent: DataFrame, on: str, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` marking child rows that have a parent. Parent keys may repeat."""
    parent_keys = parent.select(on).distinct().withColumn(flag_column, F.lit(True))
    return skew_join(child, parent_keys, on, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)
