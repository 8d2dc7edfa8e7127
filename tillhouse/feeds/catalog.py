"""Feed definitions for a site's product catalog, price categories and recipes."""

from tillhouse.feeds.forms import BOOLEAN, FLAG, LEADING_DATE, NUMBER, UUID, decimal
from tillhouse.feeds.spec import SITE, DerivedColumn, Feed, Field, Format, RecordSpec

PRODUCTS = Feed(
    "products",
    Format.JSON,
    RecordSpec(
        ".",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("code"),
            Field("name"),
            Field("type"),
            Field("num"),
            Field("parent", UUID, rename="parent_id"),
            Field("category", UUID, rename="category_id"),
            Field("deleted", BOOLEAN, stored=False),
        ),
        key=("id",),
        keep="deleted IS NOT TRUE",
    ),
)

PRODUCT_GROUPS = Feed(
    "product_groups",
    Format.JSON,
    RecordSpec(
        ".",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("name"),
            Field("description"),
            Field("code"),
            Field("num"),
            Field("parent", UUID),
            Field("deleted", BOOLEAN),
        ),
        key=("id",),
        keep="deleted IS NOT TRUE",
    ),
)

PRODUCT_CATEGORIES = Feed(
    "product_categories",
    Format.JSON,
    RecordSpec(
        ".",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("name"),
            Field("deleted", BOOLEAN),
        ),
        key=("id",),
        keep="deleted IS NOT TRUE",
    ),
)

PRODUCT_TYPES = Feed(
    "product_types",
    Format.XML,
    RecordSpec(
        "/productDto",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("num"),
            Field("code"),
            Field("name"),
            Field("productType"),
            Field("cookingPlaceType"),
            Field("mainUnit"),
            Field("productCategory"),
            Field("deleted", FLAG, stored=False),
        ),
        key=("id",),
        keep="NOT deleted",
    ),
)

PRICE_CATEGORIES = Feed(
    "price_categories",
    Format.JSON,
    RecordSpec(
        "response",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("name"),
            Field("code"),
            Field("deleted", BOOLEAN),
            Field("assignableManually", BOOLEAN),
            Field("pricingStrategy/type", rename="strategy_type"),
            Field("pricingStrategy/percent", decimal(10, 2), stored=False),
            Field("pricingStrategy/delta", decimal(10, 2), stored=False),
            DerivedColumn(
                "strategy_value", "decimal(10,2)", "coalesce(percent, delta, 0)"
            ),
        ),
        key=("id",),
    ),
)

RECIPES = Feed(
    "recipes",
    Format.JSON,
    RecordSpec(
        "assemblyCharts",
        (
            SITE,
            Field("id", UUID, rename="chart_id", required=True),
            Field("assembledProductId", UUID),
            Field("dateFrom", LEADING_DATE),
            Field("dateTo", LEADING_DATE),
            Field("assembledAmount", NUMBER.lenient),
            Field("productWriteoffStrategy", rename="writeoff_strategy"),
            Field("productSizeAssemblyStrategy", rename="size_strategy"),
            Field("technologyDescription"),
            Field("description"),
            Field("appearance"),
            Field("organoleptic"),
            Field("outputComment"),
        ),
        key=("chart_id",),
        children=RecordSpec(
            "items",
            (
                Field("id", UUID, rename="item_id", required=True),
                Field("sortWeight", NUMBER.lenient),
                Field("productId", UUID),
                Field("productSizeSpecification", UUID, rename="product_size_spec"),
                Field("amountIn", NUMBER.lenient),
                Field("amountMiddle", NUMBER.lenient),
                Field("amountOut", NUMBER.lenient),
                Field("amountIn1", NUMBER.lenient),
                Field("amountOut1", NUMBER.lenient),
                Field("amountIn2", NUMBER.lenient),
                Field("amountOut2", NUMBER.lenient),
                Field("amountIn3", NUMBER.lenient),
                Field("amountOut3", NUMBER.lenient),
                Field("packageCount", NUMBER.lenient),
                Field("packageTypeId", UUID),
            ),
            key=("item_id",),
            table="recipe_items",
        ),
    ),
)
