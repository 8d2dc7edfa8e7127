"""Feed definitions for stores, inventory, suppliers and incoming invoices."""

from tillhouse.feeds.forms import (
    DAY_FIRST_DATE,
    FLAG,
    ID,
    INTEGER,
    JOINED_TEXT,
    MONEY,
    NUMBER,
    NUMBER_OR_ZERO,
    QUANTITY,
    STRIPPED_TEXT,
    TEXT_LIST,
    UUID,
    decimal,
)
from tillhouse.feeds.spec import (
    REQUEST_DAY,
    SITE,
    DerivedColumn,
    Feed,
    Field,
    Format,
    RecordSpec,
)

STORES = Feed(
    "stores",
    Format.XML,
    RecordSpec(
        "//corporateItemDto",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("parentId", UUID),
            Field("code"),
            Field("name", STRIPPED_TEXT),
            Field("type"),
        ),
        key=("id",),
        keep="type = 'STORE'",
    ),
)

STORE_BALANCES = Feed(
    "store_balances",
    Format.JSON,
    RecordSpec(
        ".",
        (
            SITE,
            REQUEST_DAY,
            Field("store", UUID, rename="store_id"),
            Field("product", UUID, rename="product_id"),
            Field("amount", NUMBER.lenient),
            Field("sum", NUMBER.lenient, rename="stock_sum"),
        ),
    ),
    day="business_date",
)

STORE_OPERATIONS = Feed(
    "store_operations",
    Format.XML,
    RecordSpec(
        "//storeReportItemDto",
        (
            SITE,
            Field("date", DAY_FIRST_DATE, rename="business_date", required=True),
            Field("sum", NUMBER_OR_ZERO),
            Field("cost", NUMBER_OR_ZERO),
            Field("documentSum", NUMBER_OR_ZERO),
            Field("type"),
            Field("incoming", FLAG),
            Field("documentType"),
            Field("documentId", UUID),
            Field("documentNum"),
            Field("primaryStore", UUID),
            Field("secondaryAccount", UUID),
            Field("documentComment"),
        ),
    ),
    day="business_date",
)

STORE_REPORT_PRESETS = Feed(
    "store_report_presets",
    Format.XML,
    RecordSpec(
        "//storeReportPreset",
        (
            SITE,
            Field("id", ID, required=True),
            Field("name"),
            Field("comment"),
            Field("//dataDirection"),
            Field("//transactionTypes/i", JOINED_TEXT, rename="transaction_types"),
            Field(
                "//transactionTypes/i",
                TEXT_LIST,
                rename="transaction_type_list",
                stored=False,
            ),
        ),
        key=("id",),
    ),
)

SUPPLIERS = Feed(
    "suppliers",
    Format.XML,
    RecordSpec(
        "/employee",
        (
            SITE,
            Field("id", UUID),
            Field("code"),
            Field("name"),
            Field("login"),
            Field("taxpayerIdNumber"),
            Field("deleted", FLAG),
            Field("supplier", FLAG),
            Field("employee", FLAG),
            Field("client", FLAG),
            Field("representsStore", FLAG),
            Field("representedStoreId", UUID),
            Field("publicExternalData"),
        ),
        strip_fields=True,
    ),
)

INVOICES = Feed(
    "invoices",
    Format.XML,
    RecordSpec(
        ".",
        (
            SITE,
            Field("documentNumber", required=True),
            Field("conception", UUID),
            Field("comment"),
            Field("dateIncoming", DAY_FIRST_DATE.lenient),
            Field("useDefaultDocumentTime", FLAG),
            Field("invoice"),
            Field("defaultStore", UUID),
            Field("supplier", UUID),
            Field("dueDate", DAY_FIRST_DATE.lenient),
            Field("incomingDocumentNumber"),
            Field("employeePassToAccount", UUID),
            Field("transportInvoiceNumber"),
        ),
        key=("document_number",),
        children=RecordSpec(
            "//item",
            (
                DerivedColumn("line_position", "int", "child_position"),
                Field("num", INTEGER),
                Field("product", UUID),
                Field("supplierProduct", UUID),
                Field("code"),
                Field("store", UUID),
                Field("containerId", UUID),
                Field("amountUnit", UUID),
                Field("amount", QUANTITY),
                Field("actualAmount", QUANTITY),
                Field("actualUnitWeight", QUANTITY),
                Field("price", MONEY),
                Field("priceUnit"),
                Field("discountSum", MONEY),
                Field("sumWithoutNds", MONEY),
                Field("ndsPercent", decimal(5, 2)),
                Field("sum", MONEY),
                Field("customsDeclarationNumber"),
            ),
            table="invoice_items",
        ),
    ),
    day="date_incoming",
)
