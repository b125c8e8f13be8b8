"""Table specifications and schema conformance."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vendamart.functions.times import instant_to_ntz_sql

UTC_NOW = instant_to_ntz_sql("current_timestamp()")


class Field(NamedTuple):
    """A column definition. `default` is the SQL expression used when the input lacks the column."""

    name: str
    type: str
    comment: str = ""
    default: str = "NULL"


@dataclass(frozen=True)
class TableSpec:
    """A table definition: layer, columns, natural key and optional partition column.

    Rows are stored sorted by `clustered_by` to enable data skipping for lookups on that column.
    """

    layer: str
    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None
    clustered_by: str | None = None

    def declaration(self) -> dict[str, Any]:
        """Return the spec as a JSON-serializable dict."""
        return {**asdict(self), "fields": [field._asdict() for field in self.fields]}

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema. Column comments and defaults are persisted in each file's footer."""
        schema = StructType.fromDDL(
            ", ".join(f"`{f.name}` {f.type}" for f in self.fields)
        )
        for struct_field, field in zip(schema.fields, self.fields):
            struct_field.metadata = {
                "comment": field.comment,
                "default_value": field.default,
            }
        return schema


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform `df` to `spec`: drop extra columns, add defaults for missing ones and cast types."""
    input_columns = set(df.columns)
    select_exprs = [
        f"CAST({f'`{field.name}`' if field.name in input_columns else field.default} AS {field.type})"
        f" AS `{field.name}`"
        for field in spec.fields
    ]
    return df.selectExpr(*select_exprs)
