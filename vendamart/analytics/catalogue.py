"""Derive attributes missing from the exports: category hierarchy and estimated item profit."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.functions.numbers import mean
from vendamart.functions.text import fold_case_and_accents
from vendamart.model.raw import MONEY
from vendamart.operators.dedupe import dedupe_keep_first, dedupe_keep_last
from vendamart.operators.joins import as_of_join, skew_join
from vendamart.runtime import materialize
from vendamart.tables import Tables

UNCATEGORIZED = "uncategorized"

# Effective-dated cost tables, mapped to their (join key, value) columns.
_COST_TERM_COLUMNS = {
    "product_costs": ("product_id", "unit_cost"),
    "commission_rates": ("product_category_name", "commission_percent"),
}


def build_category_hierarchy(
    products: DataFrame, translation: DataFrame | None = None
) -> DataFrame:
    """Assign each reconciled product a main category and a subcategory.

    A Portuguese category name starts with its noun, so `cestos_de_barco` and `cestos_de_feira`
    share the main category `cestos`. It is labelled with the most distinctive English word in its
    translations, `baskets`, even for an untranslated category. The subcategory is the full name,
    in English if available. Matching ignores case and accents.

    If `translation` is omitted, the English names already present in `products` are used.
    """
    if translation is None:
        translated_df = products.filter("rdl_category_english <> product_category_name")
        translation = translated_df.withColumnRenamed(
            "rdl_category_english", "product_category_name_english"
        )
    name_lookup = dedupe_keep_first(
        translation.select(
            "source_row",
            _normalize_category_name(F.col("product_category_name")).alias("name"),
            _normalize_category_name(F.col("product_category_name_english")).alias(
                "english"
            ),
        ).dropna(),
        ["name"],
    )
    categories = (
        products.select("product_category_name")
        .distinct()
        .withColumn("name", _normalize_category_name(F.col("product_category_name")))
        .withColumn("noun", _extract_leading_noun())
        .join(name_lookup, "name", "left")
        .join(_translate_nouns(name_lookup), "noun", "left")
        .selectExpr(
            "product_category_name",
            "coalesce(word, noun) AS main",
            "coalesce(english, name) AS sub",
        )
    )
    return skew_join(products, categories, "product_category_name", "left").select(
        "product_id",
        "product_category_name",
        F.coalesce("main", F.lit(UNCATEGORIZED)).alias("rdl_category_hierarchy_1"),
        F.coalesce("sub", F.lit(UNCATEGORIZED)).alias("rdl_category_hierarchy_2"),
    )


def _normalize_category_name(name: Column) -> Column:
    words = F.regexp_extract_all(
        fold_case_and_accents(name), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.nullif(F.array_join(words, "_"), F.lit(""))


def _extract_leading_noun() -> Column:
    return F.substring_index("name", "_", 1)


def _translate_nouns(name_lookup: DataFrame) -> DataFrame:
    """Map each noun to the English word that is frequent in its translations and rare in others.

    Tied words are concatenated in order of earliest position, since there is no tie-breaker.
    """
    words = F.posexplode(F.split("english", "_")).alias("place", "word")
    noun_word_counts = (
        name_lookup.select(_extract_leading_noun().alias("noun"), words)
        .groupBy("noun", "word")
        .agg(F.count("*").alias("with_noun"), F.min("place").alias("place"))
    )
    word_totals = noun_word_counts.groupBy("word").agg(
        F.sum("with_noun").alias("overall")
    )
    words_by_score = (
        noun_word_counts.join(word_totals, "word")
        .groupBy("noun", F.expr("with_noun * with_noun / overall AS score"))
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, '_') AS word"
            )
        )
    )
    return dedupe_keep_last(words_by_score, ["noun"], ["score"]).select("noun", "word")


class CostAssumptions(NamedTuple):
    """Fallback rates used when no unit cost or commission rate is known for the purchase date."""

    goods_share: float = 0.60
    commission_rate: float = 0.15


def item_profit_estimate(
    layer: Tables, assumptions: CostAssumptions = CostAssumptions()
) -> DataFrame:
    """Estimate the seller's profit on each reconciled order item.

    Uses the unit cost and commission rate effective on the purchase date, if the layer has
    `product_costs` and `commission_rates`. Otherwise, the cost of goods is `goods_share` of the
    product's mean positive price, and the commission is `commission_rate` of the price charged.
    Shipping cost is the mean positive freight of the product's weight and size class, and the
    freight charged counts as revenue. The estimate is null if price or freight is null or negative.
    """

    def to_money_if_valid(amount: Column) -> Column:
        return F.when(F.expr("price >= 0 AND freight_value >= 0"), amount).cast(
            "decimal(12,2)"
        )

    assumed_cost = assumptions.goods_share * F.coalesce("usual_price", "price")
    commission_rate = F.coalesce(
        F.expr("commission_percent / 100"), F.lit(assumptions.commission_rate)
    )
    item_costs = skew_join(
        _with_cost_terms(layer), _compute_typical_amounts(layer), "product_id", "left"
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
        to_money_if_valid(F.coalesce("unit_cost", assumed_cost)).alias("goods_cost"),
        to_money_if_valid(commission_rate * F.col("price")).alias("commission"),
        to_money_if_valid(F.coalesce("usual_freight", "freight_value")).alias(
            "shipping_cost"
        ),
        F.expr(
            "unit_cost IS NULL OR commission_percent IS NULL AS rests_on_assumption"
        ),
    )
    profit = F.expr("price + freight_value - goods_cost - commission - shipping_cost")
    return item_costs.withColumn(
        "rdl_item_profit_estimate", profit.cast("decimal(12,2)")
    )


def _with_cost_terms(layer: Tables) -> DataFrame:
    """Return items with `unit_cost` and `commission_percent` as of the purchase date, if known."""
    items = layer["order_items"].select(
        "order_id", "order_item_id", "product_id", "price", "freight_value"
    )
    if _COST_TERM_COLUMNS.keys() & layer.keys():
        order_dates = layer["orders"].selectExpr(
            "order_id", "date(order_purchase_timestamp) AS day"
        )
        categories = layer["products"].select("product_id", "product_category_name")
        dated_items = skew_join(items, order_dates, "order_id", "left")
        items = materialize(skew_join(dated_items, categories, "product_id", "left"))
    for table, (key_col, value_col) in _COST_TERM_COLUMNS.items():
        if table in layer:
            items = as_of_join(
                items,
                _deduplicate_daily_terms(layer[table], key_col, value_col),
                key_col,
                "day",
                value_col,
            )
        else:
            items = items.withColumn(value_col, F.lit(None).cast(MONEY))
    return items


def _deduplicate_daily_terms(
    raw_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return the first row per key and day that has no nulls and a positive value."""
    terms = raw_df.select(
        "source_row", key_col, F.to_date("valid_from").alias("day"), value_col
    ).dropna()
    return dedupe_keep_first(terms.filter(F.col(value_col) > 0), [key_col, "day"])


def _compute_typical_amounts(layer: Tables) -> DataFrame:
    """Compute mean positive price per product and freight per weight and size class."""
    parcel_classes = layer["products"].selectExpr(
        "product_id",
        "concat(rdl_weight_category, '/', rdl_size_category) AS parcel_class",
    )
    items = layer["order_items"]
    product_stats = items.groupBy("product_id").agg(
        mean(_positive_or_null("price")).alias("usual_price"),
        F.sum(_positive_or_null("freight_value")).alias("freight"),
        F.count(_positive_or_null("freight_value")).alias("parcels"),
    )
    by_product = materialize(product_stats.join(parcel_classes, "product_id", "left"))
    by_class = by_product.groupBy("parcel_class").agg(
        F.expr("try_divide(double(sum(freight)), sum(parcels)) AS usual_freight")
    )
    return skew_join(by_product, by_class, "parcel_class", "left")


def _positive_or_null(amount_col: str) -> Column:
    return F.when(F.col(amount_col) > 0, F.col(amount_col))
