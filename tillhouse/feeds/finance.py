"""Feed definitions for accounts, balances and cash registers."""

from tillhouse.feeds.forms import (
    BOOLEAN,
    ID,
    INTEGER,
    MONEY,
    NUMBER_OR_ZERO,
    REGISTER_TIME,
    UUID,
)
from tillhouse.feeds.spec import (
    REQUEST_DAY,
    SITE,
    DerivedColumn,
    Feed,
    Field,
    Format,
    RecordSpec,
    derive_business_date,
)
from tillhouse.functions.times import end_of_day

# Maximum length of a text field in a cash register session.
REGISTER_TEXT_LENGTH = 50
REGISTER_AMOUNT_TYPE = NUMBER_OR_ZERO.lenient

ACCOUNTS = Feed(
    "accounts",
    Format.JSON,
    RecordSpec(
        ".",
        (
            SITE,
            Field("id", UUID),
            Field("accountParentId", UUID),
            Field("parentCorporateId", UUID),
            Field("code"),
            Field("deleted", BOOLEAN),
            Field("name"),
            Field("type"),
            Field("system", BOOLEAN),
            Field("customTransactionsAllowed", BOOLEAN),
        ),
        keep="deleted IS NOT TRUE",
    ),
)

PAYMENT_TYPES = Feed(
    "payment_types",
    Format.JSON,
    RecordSpec(
        ".",
        (
            SITE,
            Field("id", UUID),
            Field("rootType"),
            Field("deleted", BOOLEAN),
            Field("code"),
            Field("name"),
        ),
        keep="root_type = 'PaymentType' AND deleted IS NOT TRUE",
    ),
)

COUNTERAGENT_BALANCES = Feed(
    "counteragent_balances",
    Format.JSON,
    RecordSpec(
        ".",
        (
            SITE,
            REQUEST_DAY,
            Field("account", ID),
            Field("counteragent", ID.or_else("''")),
            Field("department", ID),
            Field("sum", MONEY.lenient),
            DerivedColumn("as_of", "timestamp_ntz", end_of_day("request_date")),
        ),
    ),
    day="business_date",
)

CASH_SHIFTS = Feed(
    "cash_shifts",
    Format.JSON,
    RecordSpec(
        ".",
        (
            SITE,
            Field("id", ID, required=True, max_length=REGISTER_TEXT_LENGTH),
            Field("sessionNumber", INTEGER),
            Field("fiscalNumber", INTEGER),
            Field("cashRegNumber", INTEGER),
            Field("cashRegSerial", max_length=REGISTER_TEXT_LENGTH),
            Field("openDate", REGISTER_TIME),
            Field("closeDate", REGISTER_TIME),
            Field("acceptDate", REGISTER_TIME),
            Field("managerId", ID, max_length=REGISTER_TEXT_LENGTH),
            Field("responsibleUserId", ID, max_length=REGISTER_TEXT_LENGTH),
            Field("sessionStartCash", REGISTER_AMOUNT_TYPE),
            Field("payOrders", REGISTER_AMOUNT_TYPE),
            Field("sumWriteoffOrders", REGISTER_AMOUNT_TYPE),
            Field("salesCash", REGISTER_AMOUNT_TYPE),
            Field("salesCredit", REGISTER_AMOUNT_TYPE),
            Field("salesCard", REGISTER_AMOUNT_TYPE),
            Field("payIn", REGISTER_AMOUNT_TYPE),
            Field("payOut", REGISTER_AMOUNT_TYPE),
            Field("payIncome", REGISTER_AMOUNT_TYPE),
            Field("cashRemain", REGISTER_AMOUNT_TYPE),
            Field("cashDiff", REGISTER_AMOUNT_TYPE),
            Field("sessionStatus", max_length=REGISTER_TEXT_LENGTH),
            Field("conceptionId", ID, max_length=REGISTER_TEXT_LENGTH),
            Field("pointOfSaleId", ID, max_length=REGISTER_TEXT_LENGTH),
            derive_business_date("open_date"),
        ),
        key=("id",),
    ),
    day="business_date",
)
