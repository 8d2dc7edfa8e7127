"""Feed definitions for employees, schedules, attendance and pay."""

from tillhouse.feeds.forms import (
    CODE_LIST,
    FLAG,
    ID,
    ID_LIST,
    INTEGER,
    LEADING_DATE,
    NUMBER,
    NUMBER_OR_ZERO,
    TIME_OF_DAY,
    UUID,
    LOCAL_TIMESTAMP,
    text_with_default,
)
from tillhouse.feeds.spec import (
    SITE,
    Feed,
    Field,
    Format,
    RecordSpec,
    derive_business_date,
    row_id,
)

# Four years, including one leap day.
AVAILABILITY_HISTORY_DAYS = 1461

EMPLOYEES = Feed(
    "employees",
    Format.XML,
    RecordSpec(
        "//employee",
        (
            SITE,
            Field("id", ID, required=True),
            Field("code"),
            Field("name"),
            Field("login"),
            Field("mainRoleId", ID),
            Field("rolesIds", ID),
            Field("mainRoleCode"),
            Field("roleCodes"),
            Field("cardNumber"),
            Field("taxpayerIdNumber"),
            Field("snils"),
            Field("preferredDepartmentCode"),
            Field("departmentCodes"),
            Field("deleted", FLAG),
            Field("supplier", FLAG),
            Field("employee", FLAG),
            Field("client", FLAG),
            Field("representsStore", FLAG),
            Field("publicExternalData", text_with_default("")),
            Field("rolesIds", ID_LIST, rename="all_role_ids"),
            Field("roleCodes", CODE_LIST, rename="all_role_codes"),
            Field("departmentCodes", CODE_LIST, rename="all_department_codes"),
        ),
        key=("id",),
        keep="NOT deleted",
    ),
)

EMPLOYEE_ROLES = Feed(
    "employee_roles",
    Format.XML,
    RecordSpec(
        "//role",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("code"),
            Field("name"),
            Field("paymentPerHour", NUMBER_OR_ZERO),
            Field("steadySalary", NUMBER_OR_ZERO),
            Field("scheduleType"),
            Field("deleted", FLAG),
        ),
        key=("id",),
        keep="NOT deleted",
    ),
)

EMPLOYEE_SALARIES = Feed(
    "employee_salaries",
    Format.XML,
    RecordSpec(
        "//salary",
        (
            row_id("record_position"),
            SITE,
            Field("employeeId", UUID),
            Field("dateFrom", LEADING_DATE, required=True),
            Field("payment", NUMBER_OR_ZERO),
        ),
    ),
)

EMPLOYEE_AVAILABILITY = Feed(
    "employee_availability",
    Format.XML,
    RecordSpec(
        "//availability",
        (
            SITE,
            Field("employeeId", UUID, required=True),
            Field("dateFrom", LOCAL_TIMESTAMP.lenient),
            Field("dateTo", LOCAL_TIMESTAMP.lenient),
        ),
        keep=(
            "date_from IS NULL"
            f" OR datediff(request_date, date(date_from)) BETWEEN 0 AND {AVAILABILITY_HISTORY_DAYS}"
        ),
    ),
)

EMPLOYEE_SHIFTS = Feed(
    "employee_shifts",
    Format.XML,
    RecordSpec(
        "//schedule",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("employeeId", UUID),
            Field("roleId", UUID),
            Field("dateFrom", LOCAL_TIMESTAMP),
            Field("dateTo", LOCAL_TIMESTAMP),
            Field("scheduleTypeCode"),
            Field("scheduleTypeId", ID),
            Field("nonPaidMinutes", INTEGER.or_else("0")),
            Field("departmentId", UUID),
            Field("departmentName"),
            derive_business_date("date_from"),
        ),
        key=("id",),
    ),
)

SCHEDULE_TYPES = Feed(
    "schedule_types",
    Format.XML,
    RecordSpec(
        "//scheduleType",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("code"),
            Field("name"),
            Field("startTime", TIME_OF_DAY),
            Field("lengthMinutes", INTEGER),
            Field("comment"),
            Field("overtime", FLAG),
            Field("deleted", FLAG),
        ),
        key=("id",),
    ),
)

ATTENDANCE_TYPES = Feed(
    "attendance_types",
    Format.XML,
    RecordSpec(
        "//attendanceType",
        (SITE, Field("code", required=True), Field("name"), Field("deleted", FLAG)),
        key=("code",),
        keep="NOT deleted",
    ),
)

ATTENDANCES = Feed(
    "attendances",
    Format.XML,
    RecordSpec(
        "/attendance",
        (
            SITE,
            Field("id", UUID, required=True),
            Field("employeeId", UUID),
            Field("roleId", UUID),
            Field("dateFrom", LOCAL_TIMESTAMP),
            Field("dateTo", LOCAL_TIMESTAMP),
            Field("attendanceType"),
            Field("departmentId", UUID),
            Field("departmentName"),
            Field("paymentDetails/regularPayedMinutes", INTEGER),
            Field("paymentDetails/regularPaymentSum", NUMBER),
            Field("paymentDetails/overtimePayedMinutes", INTEGER),
            Field("paymentDetails/overtimePayedSum", NUMBER),
            Field("paymentDetails/otherPaymentsSum", NUMBER),
            Field("created", LOCAL_TIMESTAMP),
            Field("modified", LOCAL_TIMESTAMP),
            derive_business_date("date_from"),
        ),
        key=("id",),
    ),
    day="business_date",
)
