"""Interchangeable views of the star schema for reports: stored, or derived from the sources."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendamart.functions.calendar import calendar_attributes
from vendamart.operators.dedupe import dedupe_keep_first
from vendamart.operators.joins import skew_join
from vendamart.reconcile.geolocation import get_valid_points, select_zip_points
from vendamart.reconcile.layer import reconcile, validate
from vendamart.sources.parquet_exports import read_exports
from vendamart.star.dimensions import dim_geography, dim_product, dimensions
from vendamart.star.fact import drop_shared_columns, sales_rows, build_sold_items
from vendamart.tables import Tables


class Star(Protocol):
    """Read interface for the star schema.

    Dimension names are `customer`, `product`, `seller`, `time` and `payment`. Fact rows always
    include the measures and `order_month`; filtering on it prunes the stored fact's partitions.
    """

    def dimension(self, dim_name: str) -> DataFrame:
        """Return the named dimension; `geography` is also accepted."""

    def sales(self, *dim_names: str) -> DataFrame:
        """Return the fact rows with the columns of the named dimensions."""

    def items(self, *dim_names: str) -> DataFrame:
        """Return one row per sold item with the columns of the named dimensions, except payment."""

    def order_ids(self) -> DataFrame:
        """Return the distinct order IDs in the fact."""

    def totals_per(
        self, dim_name: str, columns: Sequence[str], *measures: Column
    ) -> DataFrame:
        """Aggregate the fact by dimension member, including the given dimension `columns`."""


class StoredStar:
    """Star schema backed by loaded warehouse tables."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def dimension(self, dim_name: str) -> DataFrame:
        return self._tables[f"dim_{dim_name}"]

    def sales(self, *dim_names: str) -> DataFrame:
        return star_join(self._tables["fact_sales"], self._tables, *dim_names)

    def items(self, *dim_names: str) -> DataFrame:
        deduplicated = dedupe_keep_first(
            self.sales(), ["order_id", "order_item_id"], ["sales_key"]
        )
        return star_join(deduplicated, self._tables, *dim_names)

    def order_ids(self) -> DataFrame:
        return self.sales().select("order_id").distinct()

    def totals_per(
        self, dim_name: str, columns: Sequence[str], *measures: Column
    ) -> DataFrame:
        # Aggregate first to combine hot keys map-side; the join then reuses the same shuffle.
        join_key = f"{dim_name}_key"
        members = self.dimension(dim_name).select(join_key, *columns)
        return members.join(self.sales().groupBy(join_key).agg(*measures), join_key)


class DerivedStar:
    """Star schema derived from the sources in a single query plan, with no prior load required.

    The dimension joins that filter sales also supply the attributes, so no join runs twice, and
    the optimizer prunes columns that the query does not use.
    """

    def __init__(self, sources: Tables):
        self.layer = validate(sources)
        self.geography = None
        if "geolocation" in sources:
            self.geography = dim_geography(
                select_zip_points(get_valid_points(sources["geolocation"]))
            )
        self._bare = dimensions(self.layer, self.geography)
        self._reconciled = reconcile(sources)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, *lookups: str
    ) -> DerivedStar:
        """Create a star from a directory of Parquet exports, enriched by the given lookup tables."""
        return cls(read_exports(spark, data_dir, *lookups))

    def dimension(self, dim_name: str) -> DataFrame:
        if dim_name == "geography":
            return self.geography
        return self.dimensions(dim_name)[f"dim_{dim_name}"]

    def dimensions(self, *dim_names: str) -> Tables:
        """Return the fact's five dimensions; classify and translate products only if requested."""
        if "product" not in dim_names:
            return self._bare
        return ChainMap(
            {"dim_product": dim_product(self._reconciled["products"])}, self._bare
        )

    def sales(self, *dim_names: str) -> DataFrame:
        return _add_calendar_attributes(
            sales_rows(self.layer, self.dimensions(*dim_names)), dim_names
        )

    def items(self, *dim_names: str) -> DataFrame:
        return _add_calendar_attributes(
            build_sold_items(self.layer, self.dimensions(*dim_names)), dim_names
        )

    def order_ids(self) -> DataFrame:
        return self.items().select("order_id").distinct()

    def totals_per(
        self, dim_name: str, columns: Sequence[str], *measures: Column
    ) -> DataFrame:
        return self.sales(dim_name).groupBy(f"{dim_name}_key", *columns).agg(*measures)


def star_join(fact: DataFrame, dims: Tables, *dim_names: str) -> DataFrame:
    """Join fact rows to dimensions by surrogate key. The time dimension provides `order_date`."""
    for dim_name in dim_names:
        fact = skew_join(
            fact, drop_shared_columns(dims[f"dim_{dim_name}"]), f"{dim_name}_key"
        )
    return fact.withColumnRenamed("full_date", "order_date")


def _add_calendar_attributes(df: DataFrame, dim_names: tuple[str, ...]) -> DataFrame:
    if "time" not in dim_names:
        return df
    return df.withColumns(calendar_attributes(F.col("order_date")))
