"""Referential integrity and business rule checks on reconciled rows. Validity flags are ignored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.operators.joins import find_orphans, union_all
from vendamart.tables import Tables


class ForeignKey(NamedTuple):
    """A constraint that every value of `column` in `child` exists in `parent`."""

    name: str
    child: str
    parent: str
    column: str


class BusinessRule(NamedTuple):
    """A rule on a table. `faults` maps each checked column to its SQL violation condition."""

    name: str
    table: str
    faults: Mapping[str, str]

    @property
    def broken(self) -> Column:
        return F.expr(" OR ".join(self.faults.values()))


ORDER_CUSTOMER = ForeignKey(
    "Orders without customers", "orders", "customers", "customer_id"
)
ITEM_PRODUCT = ForeignKey(
    "Order items without products", "order_items", "products", "product_id"
)
ITEM_ORDER = ForeignKey(
    "Order items without orders", "order_items", "orders", "order_id"
)
FOREIGN_KEYS = (ORDER_CUSTOMER, ITEM_PRODUCT, ITEM_ORDER)

BUSINESS_RULES = (
    BusinessRule(
        "Negative prices or freight",
        "order_items",
        {column: f"{column} < 0" for column in ("price", "freight_value")},
    ),
    BusinessRule(
        "Invalid date sequences",
        "orders",
        {
            column: f"{column} < order_purchase_timestamp"
            for column in ("order_approved_at", "order_delivered_customer_date")
        },
    ),
)


def find_orphan_rows(
    layer: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per child row and violated foreign key, with the missing parent ID."""
    return union_all(
        find_orphans(layer[fk.child], layer[fk.parent], fk.column).select(
            F.lit(fk.name).alias("check_name"),
            "source_row",
            "order_id",
            F.col(fk.column).alias("missing_id"),
        )
        for fk in foreign_keys
    )


def find_business_rule_violations(
    layer: Tables, rules: Sequence[BusinessRule] = BUSINESS_RULES
) -> DataFrame:
    """Return one row per record and violated rule, listing the columns that failed."""

    def find_violations(rule: BusinessRule) -> DataFrame:
        failed_columns = [
            F.when(F.expr(condition), column)
            for column, condition in rule.faults.items()
        ]
        violations_df = layer[rule.table].filter(rule.broken)
        return violations_df.select(
            F.lit(rule.name).alias("check_name"),
            "source_row",
            "order_id",
            F.concat_ws(",", *failed_columns).alias("bad_columns"),
        )

    return union_all(map(find_violations, rules))
