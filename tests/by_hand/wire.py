"""Reference response parsing using the standard library's XML and JSON parsers."""

from __future__ import annotations

import json
import re
from datetime import UTC, date, datetime, time
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, partial
from xml.etree import ElementTree

import pyarrow.parquet as pq


def make_validating_parser(pattern, convert):
    regex = re.compile(pattern, re.ASCII | re.DOTALL)

    def parse(text):
        if not regex.fullmatch(text):
            raise ValueError(text)
        return convert(text)

    return parse


parse_decimal = make_validating_parser(r"[-+]?\d+(\.\d+)?([eE][-+]?\d+)?", Decimal)
parse_iso_datetime = make_validating_parser(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?", datetime.fromisoformat
)


def whole(text, bits=32):
    value = parse_decimal(text)
    if value != int(value) or not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1):
        raise ValueError(text)
    return int(value)


def rounded(text, digits=18, places=2):
    if abs(parse_decimal(text)) >= 10 ** (digits - places) - Decimal(5).scaleb(
        -places - 1
    ):
        raise ValueError(text)
    return parse_decimal(text).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def parse_money_or_zero(text):
    try:
        return rounded(text or "0")
    except ValueError:
        return Decimal(0)


def zoned(text):
    return parse_iso_datetime(text).replace(
        tzinfo=parse_iso_datetime(text).tzinfo or UTC
    )


def register_time(text):
    value = parse_iso_datetime(text)
    if value.year < 1753:
        raise ValueError(text)
    return value.replace(tzinfo=None, microsecond=value.microsecond // 1000 * 1000)


FIELD_PARSERS = {
    "uuid": make_validating_parser(
        r"(?i)[\da-f]{8}(-[\da-f]{4}){3}-[\da-f]{12}", str.lower
    ),
    "key": str.lower,
    "number": lambda text: float(parse_decimal(text)),
    "whole": whole,
    "long": partial(whole, bits=64),
    "money": rounded,
    "quantity": partial(rounded, places=3),
    "price": partial(rounded, digits=10),
    "percent": partial(rounded, digits=5),
    "dmy": make_validating_parser(
        r"[\d.]+\.\d{4}", lambda text: datetime.strptime(text, "%d.%m.%Y").date()
    ),
    "dmyhm": make_validating_parser(
        r"[\d.]+ [\d:]+", lambda text: datetime.strptime(text, "%d.%m.%Y %H:%M")
    ),
    "ymd": make_validating_parser(
        r"\d{4}-\d\d-\d\d.*", lambda text: date.fromisoformat(text[:10])
    ),
    "clock": make_validating_parser(
        r"\d\d?(:\d\d?){1,2}", lambda text: str(time(*map(int, text.split(":"))))
    ),
    "wall": lambda text: parse_iso_datetime(text).replace(tzinfo=None),
    "zoned": zoned,
    "register": register_time,
}

# Each layout lists the format, record path and fields, then the child path and fields after `>`.
# Modifiers after the parser name: `!` = required, `?` = treat invalid as blank, `0` = default to 0.
FEED_LAYOUTS = {
    "accounts": """json . id:uuid accountParentId:uuid parentCorporateId:uuid code deleted:bool name
        type system:bool customTransactionsAllowed:bool""",
    "attendance_types": "xml //attendanceType code:! name deleted:flag",
    "attendances": """xml /attendance id:uuid! employeeId:uuid roleId:uuid dateFrom:wall dateTo:wall
        attendanceType departmentId:uuid departmentName created:wall modified:wall
        paymentDetails/regularPayedMinutes:whole paymentDetails/regularPaymentSum:number
        paymentDetails/overtimePayedMinutes:whole paymentDetails/overtimePayedSum:number
        paymentDetails/otherPaymentsSum:number""",
    "cash_shifts": """json . id:key! sessionNumber:whole fiscalNumber:whole cashRegNumber:whole
        cashRegSerial openDate:register? closeDate:register? acceptDate:register? managerId:key
        responsibleUserId:key sessionStartCash:number?0 payOrders:number?0
        sumWriteoffOrders:number?0 salesCash:number?0 salesCredit:number?0 salesCard:number?0
        payIn:number?0 payOut:number?0 payIncome:number?0 cashRemain:number?0 cashDiff:number?0
        sessionStatus conceptionId:key pointOfSaleId:key""",
    "counteragent_balances": "json . account:key counteragent:key department:key sum:money?",
    "delivery_consolidated": """xml //row date:dmy! orderCount:number? avgReceipt:number?
        orderCountCourier:number? orderCountPickup:number? revenue:number?
        ratioCostWriteoff:number? planExecutionPercent:number? dishAmount:number?
        dishAmountPerOrder:number?""",
    "delivery_couriers": """xml //row courier > //metric metricType totalTime:number0
        onTheWayTime:number0 doubleOrders:number0 tripleOrders:number0 orderCount:number0""",
    "delivery_half_hour": """xml //row halfHourDate:dmyhm! > //metric deliveryType
        avgDishAmountPerReceipt:number0 avgReceipt:number0 dishAmount:number0 orderCount:number0""",
    "delivery_loyalty": """xml //row date:dmy! metricType newGuestCount:number0
        orderCountPerGuest:number0 totalOrderCount:number0 > //region region orderCount:number0""",
    "delivery_regions": """xml //row region averageDeliveryTime:number0
        deliveredOrdersPercent:number0 maxOrderCountDay:number0 orderCount:number0""",
    "employee_availability": "xml //availability employeeId:uuid! dateFrom:wall? dateTo:wall?",
    "employee_roles": """xml //role id:uuid! code name paymentPerHour:number0 steadySalary:number0
        scheduleType deleted:flag""",
    "employee_salaries": "xml //salary employeeId:uuid dateFrom:ymd! payment:number0",
    "employee_shifts": """xml //schedule id:uuid! employeeId:uuid roleId:uuid dateFrom:wall
        dateTo:wall scheduleTypeCode scheduleTypeId:key nonPaidMinutes:whole0 departmentId:uuid
        departmentName""",
    "employees": """xml //employee id:key! code name login mainRoleId:key rolesIds:key mainRoleCode
        roleCodes cardNumber taxpayerIdNumber snils preferredDepartmentCode departmentCodes
        deleted:flag supplier:flag employee:flag client:flag representsStore:flag
        publicExternalData""",
    "events": "xml //event id:uuid! date:zoned type > /attribute name value type",
    "invoices": """xml . documentNumber:! conception:uuid comment dateIncoming:dmy?
        useDefaultDocumentTime:flag invoice defaultStore:uuid supplier:uuid dueDate:dmy?
        incomingDocumentNumber employeePassToAccount:uuid transportInvoiceNumber
        > //item num:whole product:uuid supplierProduct:uuid code store:uuid containerId:uuid
        amountUnit:uuid amount:quantity actualAmount:quantity actualUnitWeight:quantity price:money
        priceUnit discountSum:money sumWithoutNds:money ndsPercent:percent sum:money
        customsDeclarationNumber""",
    "order_cycle": """xml //row metricType pizzaTime:number0 cuttingTime:number0 onShelfTime:number0
        inRestaurantTime:number0 onTheWayTime:number0 totalTime:number0""",
    "payment_types": "json . id:uuid rootType deleted:bool code name",
    "price_categories": """json response id:uuid! name code deleted:bool assignableManually:bool
        pricingStrategy/type pricingStrategy/percent:price pricingStrategy/delta:price""",
    "product_categories": "json . id:uuid! name deleted:bool",
    "product_groups": "json . id:uuid! name description code num parent:uuid deleted:bool",
    "product_types": """xml /productDto id:uuid! num code name productType cookingPlaceType mainUnit
        productCategory deleted:flag""",
    "products": "json . id:uuid! code name type num parent:uuid category:uuid deleted:bool",
    "recipes": """json assemblyCharts id:uuid! assembledProductId:uuid dateFrom:ymd dateTo:ymd
        assembledAmount:number? productWriteoffStrategy productSizeAssemblyStrategy
        technologyDescription description appearance organoleptic outputComment
        > items id:uuid! sortWeight:number? productId:uuid productSizeSpecification:uuid
        amountIn:number? amountMiddle:number? amountOut:number? amountIn1:number?
        amountOut1:number? amountIn2:number? amountOut2:number? amountIn3:number?
        amountOut3:number? packageCount:number? packageTypeId:uuid""",
    "replications": """xml //replicationStatusDto departmentId:uuid departmentName
        lastReceiveDate:zoned lastSendDate:zoned status""",
    "schedule_types": """xml //scheduleType id:uuid! code name startTime:clock lengthMinutes:whole
        comment overtime:flag deleted:flag""",
    "store_balances": "json . store:uuid product:uuid amount:number? sum:number?",
    "store_operations": """xml //storeReportItemDto date:dmy! sum:number0 cost:number0
        documentSum:number0 type incoming:flag documentType documentId:uuid documentNum
        primaryStore:uuid secondaryAccount:uuid documentComment""",
    "store_report_presets": "xml //storeReportPreset id:key! name comment",
    "stores": "xml //corporateItemDto id:uuid! parentId:uuid code name type",
    "suppliers": """xml /employee id:uuid code name login taxpayerIdNumber deleted:flag
        supplier:flag employee:flag client:flag representsStore:flag representedStoreId:uuid
        publicExternalData""",
}

LENGTH_LIMITED_FIELDS = (
    """id cash_reg_serial manager_id responsible_user_id session_status conception_id
    point_of_sale_id""".split()
)


class Record(dict):
    """A dict with attribute-style read access."""

    __getattr__ = dict.__getitem__

    def plus(self, **values):
        return Record({**self, **values})


def find(node, path):
    if isinstance(node, ElementTree.Element):
        tag = path.lstrip("/")
        if path.startswith("//"):
            nested = (
                [child] if child.tag == tag else find(child, path) for child in node
            )
            return [element for elements in nested for element in elements]
        return node.findall(tag)
    value = node if path == "." else get_by_path(node, path)
    return value if isinstance(value, list) else []


def get_by_path(node, path):
    for segment in path.split("/"):
        if isinstance(node, ElementTree.Element):
            node = node.find(segment)
        else:
            node = node.get(segment) if isinstance(node, dict) else None
    return node.text or "" if isinstance(node, ElementTree.Element) else node


@cache
def split_field(field):
    path, parser_name, modifiers = re.fullmatch(
        r"([\w/]+):?([a-z]*)(.*)", field
    ).groups()
    return (
        re.sub("([A-Z])", r"_\1", path.split("/")[-1]).lower(),
        path,
        parser_name,
        modifiers,
    )


def parse_record(node, fields, feed):
    record = Record(node=node, texts={}, missing=[], junk=[])
    for field in fields:
        name, path, parser_name, modifiers = split_field(field)
        text = get_by_path(node, path)
        if feed == "suppliers":
            text = text.strip() if text else None
        record.texts[name] = text
        if "!" in modifiers and not text:
            record.missing.append(name)
        if parser_name == "bool":
            record[name] = text if isinstance(text, bool) else None
        elif parser_name == "flag":
            record[name] = text == "true"
        elif not parser_name:
            record[name] = text
        else:
            record[name] = 0 if "0" in modifiers else None
            try:
                if text not in (None, ""):
                    record[name] = FIELD_PARSERS[parser_name](str(text))
            except ValueError:
                record.junk.extend([] if "?" in modifiers else [name])
    too_long = feed == "cash_shifts" and any(
        len(record.texts[n] or "") > 50 for n in LENGTH_LIMITED_FIELDS
    )
    return record.plus(
        too_long=too_long, valid=not (record.missing or record.junk or too_long)
    )


def parse_nested_records(node, levels, response):
    if not levels:
        return []
    path, *fields = levels[0].split()
    return [
        parse_record(record_node, fields, response.feed).plus(
            position=position,
            response=response,
            site_id=response.site_id,
            children=parse_nested_records(record_node, levels[1:], response),
        )
        for position, record_node in enumerate(find(node, path), 1)
    ]


def not_json(constant):
    raise ValueError(constant)


def parse_response(row):
    response = Record(row, pairs=frozenset((row["params"] or "").split("&")))
    if response.status != 200:
        return response.plus(reason="status")
    if not response.body:
        return response.plus(reason="empty")
    body_format, layout = FEED_LAYOUTS[response.feed].split(maxsplit=1)
    try:
        if body_format == "xml":
            root = ElementTree.fromstring(response.body)
        else:
            json_options = {
                "parse_float": str,
                "parse_int": str,
                "parse_constant": not_json,
            }
            root = json.loads(response.body, **json_options)
            if not isinstance(root, list if layout.startswith(".") else dict):
                raise ValueError("wrong kind")
    except (ValueError, ElementTree.ParseError):
        return response.plus(reason="malformed")
    response["revision"] = parse_record(root, ["revision:long?"], None).revision
    return response.plus(
        reason=None, records=parse_nested_records(root, layout.split(">"), response)
    )


@cache
def landed(data_dir):
    """Return all parsed responses for known feeds in fetch order; valid ones have no `reason`."""
    rows = pq.read_table(f"{data_dir}/payloads.parquet").to_pylist()
    rows.sort(key=lambda row: (row["fetched_at"], row["payload_id"]))
    return [parse_response(row) for row in rows if row["feed"] in FEED_LAYOUTS]


def table(data_dir, name):
    return [
        Record(row) for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def get_valid_responses(data_dir, feed, run_kind=None):
    return [
        response
        for response in landed(data_dir)
        if response.feed == feed
        and not response.reason
        and run_kind in (None, response.run_kind)
    ]


def groups(rows, *keys):
    rows_by_key = {}
    for row in rows:
        rows_by_key.setdefault(tuple(row[key] for key in keys), []).append(row)
    return rows_by_key


def first(rows, *keys):
    return [group[0] for group in groups(rows, "site_id", *keys).values()]


def last(rows, *keys):
    return [group[-1] for group in groups(rows, "site_id", *keys).values()]


def valid(responses):
    return [
        record for response in responses for record in response.records if record.valid
    ]


def get_latest_valid_records(data_dir, feed):
    """Return the valid records from each site's latest valid response."""
    return valid(last(get_valid_responses(data_dir, feed)))


def live(records):
    return [record for record in records if not record.deleted]
