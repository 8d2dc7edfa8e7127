"""Feed definitions for the delivery reports computed by each site's server."""

from tillhouse.feeds.forms import (
    DAY_FIRST_DATE,
    DAY_FIRST_TIME,
    NUMBER,
    NUMBER_OR_ZERO,
    text_with_default,
)
from tillhouse.feeds.spec import (
    REQUEST_DAY,
    SITE,
    Feed,
    Field,
    Format,
    RecordSpec,
    derive_business_date,
    row_id,
)

# Default name for unnamed regions in the loyalty tables (Russian for "unknown").
UNKNOWN_REGION = "Неизвестно"

DELIVERY_CONSOLIDATED = Feed(
    "delivery_consolidated",
    Format.XML,
    RecordSpec(
        "//row",
        (
            SITE,
            Field("date", DAY_FIRST_DATE, rename="business_date", required=True),
            Field("orderCount", NUMBER.lenient),
            Field("avgReceipt", NUMBER.lenient),
            Field("orderCountCourier", NUMBER.lenient),
            Field("orderCountPickup", NUMBER.lenient),
            Field("revenue", NUMBER.lenient),
            Field("ratioCostWriteoff", NUMBER.lenient),
            Field("planExecutionPercent", NUMBER.lenient),
            Field("dishAmount", NUMBER.lenient),
            Field("dishAmountPerOrder", NUMBER.lenient),
        ),
        key=("business_date",),
    ),
    day="business_date",
)

DELIVERY_COURIERS = Feed(
    "delivery_couriers",
    Format.XML,
    RecordSpec(
        "//row",
        (
            row_id("request_date", "record_position", "child_position"),
            SITE,
            REQUEST_DAY,
            Field("courier"),
        ),
        children=RecordSpec(
            "//metric",
            (
                Field("metricType"),
                Field("totalTime", NUMBER_OR_ZERO),
                Field("onTheWayTime", NUMBER_OR_ZERO),
                Field("doubleOrders", NUMBER_OR_ZERO, rename="doubled_orders"),
                Field("tripleOrders", NUMBER_OR_ZERO, rename="tripled_orders"),
                Field("orderCount", NUMBER_OR_ZERO),
            ),
        ),
    ),
    day="business_date",
)

DELIVERY_HALF_HOUR = Feed(
    "delivery_half_hour",
    Format.XML,
    RecordSpec(
        "//row",
        (
            row_id("request_date", "record_position", "child_position"),
            SITE,
            derive_business_date("half_hour_date"),
            Field("halfHourDate", DAY_FIRST_TIME, required=True),
        ),
        children=RecordSpec(
            "//metric",
            (
                Field("deliveryType"),
                Field("avgDishAmountPerReceipt", NUMBER_OR_ZERO),
                Field("avgReceipt", NUMBER_OR_ZERO),
                Field("dishAmount", NUMBER_OR_ZERO),
                Field("orderCount", NUMBER_OR_ZERO),
            ),
        ),
    ),
    day="business_date",
)

# Daily totals are repeated on every region row, so they must not be summed.
DELIVERY_LOYALTY = Feed(
    "delivery_loyalty",
    Format.XML,
    RecordSpec(
        "//row",
        (
            row_id(
                "run_kind",
                "request_date",
                "asked_metric",
                "record_position",
                "child_position",
            ),
            SITE,
            Field("date", DAY_FIRST_DATE, rename="business_date", required=True),
            Field("metricType"),
            Field("newGuestCount", NUMBER_OR_ZERO),
            Field("orderCountPerGuest", NUMBER_OR_ZERO),
            Field("totalOrderCount", NUMBER_OR_ZERO),
        ),
        children=RecordSpec(
            "//region",
            (
                Field("region", text_with_default(UNKNOWN_REGION)),
                Field("orderCount", NUMBER_OR_ZERO, rename="region_order_count"),
            ),
        ),
    ),
    day="business_date",
    metric_types=("MAXIMUM", "AVERAGE"),
)

DELIVERY_REGIONS = Feed(
    "delivery_regions",
    Format.XML,
    RecordSpec(
        "//row",
        (
            row_id("record_position"),
            SITE,
            Field("region", text_with_default("")),
            Field("averageDeliveryTime", NUMBER_OR_ZERO),
            Field("deliveredOrdersPercent", NUMBER_OR_ZERO),
            Field("maxOrderCountDay", NUMBER_OR_ZERO),
            Field("orderCount", NUMBER_OR_ZERO),
        ),
    ),
    ignore_empty=True,
)

ORDER_CYCLE = Feed(
    "order_cycle",
    Format.XML,
    RecordSpec(
        "//row",
        (
            row_id("record_position"),
            SITE,
            Field("metricType", text_with_default("")),
            Field("pizzaTime", NUMBER_OR_ZERO),
            Field("cuttingTime", NUMBER_OR_ZERO),
            Field("onShelfTime", NUMBER_OR_ZERO),
            Field("inRestaurantTime", NUMBER_OR_ZERO),
            Field("onTheWayTime", NUMBER_OR_ZERO),
            Field("totalTime", NUMBER_OR_ZERO),
        ),
    ),
)
