"""Recipe reports: base ingredients, dish costs and theoretical ingredient usage."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds.catalog import RECIPES
from tillhouse.functions.amounts import QUANTITY, total
from tillhouse.functions.times import date_literal
from tillhouse.operators.expansion import Expansion, expand_assemblies
from tillhouse.operators.keys import (
    aggregate,
    join_lookup,
    semi_join,
    not_matching,
    deduplicate_by_key,
)
from tillhouse.session import checkpoint, save
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.records import read_current_records, read_valid_children
from tillhouse.sources.tables import read_facts, read_table

logger = logging.getLogger(__name__)

CYCLIC_RECIPES = Table(
    "looping_recipes", {"site_id": "bigint", "product_id": "string"}, "looping_recipes"
)
CYCLIC_RECIPE_SALES = Table(
    "looping_sales",
    {
        "site_id": "bigint",
        "business_date": "date",
        "product_id": "string",
        "sold": "double",
    },
    "looping_sales",
)

# Composite key of a product version: site, effective date and product.
_PRODUCT = "struct(site_id, since, product_id)"


def recipe_base_ingredients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = date(2025, 3, 9),
) -> DataFrame:
    """Compute the base ingredients per unit of each product from the recipes effective on `day`.

    Products whose recipes lead to a cycle cannot be expanded. They are written to the
    `looping_recipes` table instead, for kitchen staff to correct.
    """
    recipes = _read_dated_recipes(read_table(spark, data_dir, "payloads"))
    effective_recipes = checkpoint(
        _get_effective_recipes(recipes.selectExpr("*", f"{date_literal(day)} AS since"))
    )
    expansion = _expand_recipes(effective_recipes)

    warehouse = Warehouse(spark, warehouse_dir)
    row_counts = warehouse.overwrite(
        {CYCLIC_RECIPES: expansion.looping.select("assembly.*")}
    )
    logger.info(
        "%d products have recipes that reach a loop", row_counts[CYCLIC_RECIPES]
    )
    return expansion.base_parts.selectExpr(
        "assembly.*",
        "part.product_id AS ingredient_id",
        "amount AS amount_per_unit",
        "depth",
    ).drop("since")


def dish_costs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = date(2025, 3, 9),
) -> DataFrame:
    """Compute the base ingredient cost per unit of each product, for use in menu pricing.

    Ingredients are priced at the site's weighted average unit cost over all receipts through
    `day`, including cost corrections. Ingredients with no receipts add no cost and are
    counted in `unpriced_ingredients`.
    """
    receipts = read_facts(
        spark,
        data_dir,
        "stock_movements",
        "site_id",
        "product_id AS ingredient_id",
        "if(is_cost_correction, 0, amount) AS amount",
        "line_cost",
        where=f"""incoming AND (amount > 0 OR is_cost_correction) AND line_cost IS NOT NULL
            AND business_date <= {date_literal(day)}""",
    )
    ingredient_keys = ["site_id", "ingredient_id"]
    price_expr = "try_divide(double(sum(line_cost)), double(sum(amount)))"
    prices = aggregate(receipts, ingredient_keys, price=price_expr)
    return aggregate(
        join_lookup(
            recipe_base_ingredients(spark, data_dir, warehouse_dir, day),
            prices,
            ingredient_keys,
        ),
        ["site_id", "product_id"],
        ingredient_count="count(*)",
        unpriced_ingredients="count_if(price IS NULL)",
        cost_per_unit="coalesce(sum(amount_per_unit * price), 0)",
    )


def theoretical_usage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the theoretical ingredient usage of each day's sales with actual write-offs.

    A sale consumes the base ingredients of the recipes effective that day; a product without a
    recipe is its own ingredient. Sales whose recipes lead to a cycle are excluded and written to
    `looping_sales`. Recipes are expanded once per site and interval between recipe changes.
    """
    payloads = read_table(spark, data_dir, "payloads")
    recipes = checkpoint(_read_dated_recipes(payloads))
    sales = save(_daily_sales(spark, data_dir))
    site_day_keys = ["site_id", "business_date"]
    change_dates = recipes.selectExpr(
        "site_id", "explode(array(date_from, date_to)) AS since"
    )
    calendar = sales.selectExpr(*site_day_keys, "date(NULL) AS since").union(
        change_dates.filter("since IS NOT NULL").select("site_id", "since", "since")
    )
    last_change_expr = (
        "max(since) OVER (PARTITION BY site_id ORDER BY business_date) AS since"
    )
    effective_dates = save(
        calendar.distinct()
        .selectExpr(*site_day_keys, "since IS NULL AS has_sales", last_change_expr)
        .filter("has_sales")
        .drop("has_sales")
    )
    interval_starts = effective_dates.select("site_id", "since").distinct()
    effective_recipes = checkpoint(
        _get_effective_recipes(recipes.join(interval_starts, "site_id"))
    )
    expansion = _expand_recipes(effective_recipes)

    keyed_sales = sales.join(effective_dates, site_day_keys).selectExpr(
        "*", f"{_PRODUCT} AS assembly"
    )
    cyclic_sales = semi_join(keyed_sales, expansion.looping)
    row_counts = Warehouse(spark, warehouse_dir).overwrite(
        {CYCLIC_RECIPE_SALES: cyclic_sales}
    )
    logger.info(
        "%d products and days have sales whose recipes reach a loop",
        row_counts[CYCLIC_RECIPE_SALES],
    )
    recipe_usage = keyed_sales.join(expansion.base_parts, "assembly").selectExpr(
        *site_day_keys, "part.product_id AS ingredient_id", "sold * amount AS used"
    )
    sales_without_recipe = not_matching(
        keyed_sales, effective_recipes.select("assembly")
    )
    direct_usage = sales_without_recipe.select(*site_day_keys, "product_id", "sold")
    write_offs = read_facts(
        spark,
        data_dir,
        "stock_movements",
        *site_day_keys,
        "product_id AS ingredient_id",
        "amount",
        where="""product_id IS NOT NULL AND business_date IS NOT NULL
            AND transaction_type IN ('SALE', 'WASTE')
            AND incoming IS NOT TRUE AND is_cost_correction IS NOT TRUE""",
    )
    usage = aggregate(
        recipe_usage.union(direct_usage).unionByName(
            write_offs, allowMissingColumns=True
        ),
        [*site_day_keys, "ingredient_id"],
        theoretical_amount=total("used", "double"),
        written_off_amount=total("amount", QUANTITY),
    )
    percent_expr = "try_divide(100 * double(written_off_amount), theoretical_amount)"
    return usage.selectExpr("*", f"{percent_expr} AS written_off_percent")


def _daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["order_id", "product_id", "amount"]
    predicate = "product_id IS NOT NULL AND amount > 0"
    items = read_facts(spark, data_dir, "order_items", *columns, where=predicate)
    columns = ["site_id", "date(opened_at) AS business_date"]
    predicate = "opened_at IS NOT NULL"
    orders = read_facts(spark, data_dir, "delivery_orders", *columns, where=predicate)
    group_keys = ["site_id", "business_date", "product_id"]
    matched_items = join_lookup(items, orders, ["order_id"]).filter(
        "site_id IS NOT NULL"
    )
    return aggregate(matched_items, group_keys, sold="double(sum(amount))")


def _read_dated_recipes(payloads: DataFrame) -> DataFrame:
    columns = [
        "date_from",
        "date_to",
        "assembled_product_id",
        "assembled_amount",
        "children",
    ]
    recipes = read_current_records(payloads, RECIPES, *columns)
    return recipes.filter("assembled_product_id IS NOT NULL AND assembled_amount > 0")


def _get_effective_recipes(recipes: DataFrame) -> DataFrame:
    """Return the latest-starting recipe effective for each `assembly` (site, `since`, product)."""
    candidates = recipes.filter(
        "date_from <= since AND (date_to IS NULL OR date_to > since)"
    ).selectExpr(
        "struct(site_id, since, assembled_product_id AS product_id) AS assembly",
        "struct(date_from, -landed.record_position) AS newest_then_first",
        "assembled_amount",
        "children",
    )
    return deduplicate_by_key(
        candidates, ["assembly"], "last", "newest_then_first"
    ).drop("newest_then_first")


def _expand_recipes(effective_recipes: DataFrame) -> Expansion:
    items = read_valid_children(
        effective_recipes.select("*", "assembly.site_id", "assembly.since"), RECIPES
    )
    items = items.selectExpr(
        "assembly",
        "item_id",
        "child_position",
        f"{_PRODUCT} AS part",
        "amount_in",
        "assembled_amount",
    )
    ingredients = (
        deduplicate_by_key(items, ["assembly", "item_id"], "first", "child_position")
        .filter("part.product_id IS NOT NULL AND amount_in > 0")
        .selectExpr("assembly", "part", "amount_in / assembled_amount AS amount")
    )
    parts_with_recipe = effective_recipes.selectExpr(
        "assembly AS part", "true AS nested"
    )
    return expand_assemblies(
        join_lookup(ingredients, parts_with_recipe, ["part"]).fillna({"nested": False})
    )
