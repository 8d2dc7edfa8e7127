"""Tests for response validation and record extraction.

All response bodies here, including the malformed ones, are synthetic.
"""

import json
from decimal import Decimal
from itertools import permutations

from tests.support import collect_rows, settings, tag, uid, values
from tillhouse.feeds import FEEDS
from tillhouse.sources.records import read_current_records, read_records
from tillhouse.sources.responses import get_valid_responses, response_log
from tillhouse.sources.tables import read_table


def get_failures_by_body(spark, landing, feed, bodies):
    for body in bodies:
        landing.add(feed, body)
    log = response_log(read_table(spark, landing.path, "payloads"), [FEEDS[feed]])
    return dict(
        zip(bodies, (failure for _, failure in values(log, "payload_id", "failure")))
    )


def records(spark, landing, feed, body):
    landing.add(feed, body, params="metricType=MAXIMUM")
    responses = get_valid_responses(
        read_table(spark, landing.path, "payloads"), FEEDS[feed]
    )
    return read_records(responses, FEEDS[feed])


def test_xml_must_be_exactly_one_document(spark, landing):
    valid = [
        "<a/>",
        "<a></a >\n",
        "<a><a/></a>",
        "﻿<?xml version='1.0' encoding='windows-1251'?>\n<склады>ж</склады>",
        "<!DOCTYPE a><!-- <b/> --><a note='/>' /><!-- </b> -->",
        "<a><b/></a><!-- </b> --><?done?>",
        "<r></r><!--</r-->",
        "<!DOCTYPE a [<!ENTITY x 'y'>]><a>&x;</a>",
    ]
    malformed = [
        " ",
        "Server is starting",
        "<a><b>1</b>",
        "<a><b>1</b></a",
        "<a></b>",
        "<a/><a/>",
        "<a></a><a></a>",
        "<a></a> and more",
        "<html><body>Back soon<br></body></html>",
        "<a>&nbsp;</a>",
        "<!DOCTYPE a [<!ENTITY x SYSTEM 'file:///etc/hostname'>]><a>&x;</a>",
        "<!DOCTYPE a [<!ENTITY x '&x;&x;'>]><a>&x;</a>",
        "[]",
    ]
    expected = dict.fromkeys(valid) | dict.fromkeys(malformed, "malformed")
    expected |= {"": "empty", None: "empty"}
    assert get_failures_by_body(spark, landing, "stores", expected) == expected


def test_json_must_be_exactly_one_value_of_expected_type(spark, landing):
    arrays = dict.fromkeys(["[]", " \n[1, null] ", '[{"id": 1, "id": 2}]'])
    arrays |= dict.fromkeys(
        ["{}", "null", "[", "[] x", "[][]", "[],[]", "[]]", "[NaN]", "['a']", "[1,]"],
        "malformed",
    )
    assert get_failures_by_body(spark, landing, "products", arrays) == arrays
    objects = {
        "{}": None,
        '{"assemblyCharts": 1}': None,
        "[]": "malformed",
        "{}}": "malformed",
    }
    assert get_failures_by_body(spark, landing, "recipes", objects) == objects


def test_outermost_records_are_found_at_any_depth_in_document_order(spark, landing):
    nested = tag("row", region="deep")
    for _ in range(100):
        nested = tag("wrapper", nested)
    body = tag(
        "row",
        nested,
        "<!-- <row><region>comment</region></row> -->",
        "<note><![CDATA[<row><region>quoted</region></row>]]></note>",
        "<rows kind='row'><row kind='/>'/></rows>",
        tag(
            "row", tag("row", region="inner"), "<rowCount>1</rowCount>", region="outer"
        ),
    )
    parsed = records(spark, landing, "delivery_regions", body)
    assert values(parsed, "record_position", "region") == [
        (1, "deep"),
        (2, ""),
        (3, "outer"),
    ]


def test_extraction_ignores_markup_that_resembles_records(spark, landing):
    row = tag("row", region="real")
    decoy = tag("row", region="decoy")
    bodies = [
        tag("all", tag("rows", row), region="outside"),
        "<?xml version='1.0'?>\n" + tag("all", row),
        tag("row", row),
        tag("all", f"<!--{decoy}-->", row),
        tag("all", row, f"<![CDATA[{decoy}]]>"),
        tag("all", f"<?note {decoy}?>", row),
        f"<?note <all>{decoy}?>" + tag("all", row),
        tag("all", "<row><?note </row>?><region>real</region></row>"),
        tag("all", tag("row", decoy, region="real")),
        tag("all", "<row kind='a'><region>real</region></row >"),
    ]
    for body in [*bodies, decoy, f"<?xml version='1.0'?>{decoy}"]:
        landing.add("delivery_regions", body)
    parsed = records(spark, landing, "delivery_regions", "<all/>")
    assert values(parsed, "payload_id", "region") == [
        (n + 1, "real") for n in range(len(bodies))
    ]


def test_deeply_nested_record_tags_yield_only_outer_record(spark, landing):
    nested = tag("row", region="inner", orderCount=1)
    for _ in range(200):
        nested = tag("row", nested, "<row/>")
    body = tag(
        "all",
        tag("row", nested, region="outer", orderCount=7),
        tag("row", region="next"),
    )
    parsed = records(spark, landing, "delivery_regions", body)
    expected = [(1, "outer", 7), (2, "next", 0)]
    assert values(parsed, "record_position", "region", "order_count") == expected


def test_tags_are_case_sensitive_in_case_insensitive_session(spark, landing):
    cdata = "<![CDATA[<Region>right]]>"
    row = tag("row", Region="wrong", region=cdata, OrderCount="n/a")
    attendances = tag("all", tag("Attendance", id=uid(1)), tag("attendance", id=uid(2)))
    with settings(spark, {"spark.sql.caseSensitive": "false"}):
        parsed = records(
            spark, landing, "delivery_regions", tag("report", row, tag("Row"))
        )
        assert values(parsed, "region", "reasons") == [("<Region>right", None)]
        assert values(records(spark, landing, "attendances", attendances), "id") == [
            uid(2)
        ]


def test_declared_entities_are_expanded_outside_of_cdata(spark, landing):
    doctype = """<!DOCTYPE r [<!ENTITY a '1$ &amp; '><!ENTITY b "&a;&a;">]>"""
    body = doctype + tag("r", tag("row", region="&lt;&b;<![CDATA[&a;]]>"))
    assert values(records(spark, landing, "delivery_regions", body), "region") == [
        "<1$ & 1$ & &a;"
    ]


def test_nested_entities_are_expanded_at_any_depth_and_in_any_order(spark, landing):
    shallow = ["<!ENTITY a '&b;'>", """<!ENTITY b "it's">""", "<!ENTITY c '&a;'>"]
    chain = [f"<!ENTITY e{n} '&e{n + 1};'>" for n in range(200)]
    deep = [
        *chain[::2],
        "<!ENTITY c '&e0;'>",
        "<!ENTITY e200 '&b;'>",
        shallow[1],
        *chain[::-2],
    ]
    orderings = [
        *permutations(shallow),
        deep,
        [*shallow, "<!ENTITY b 'declared again'>"],
    ]
    report = tag("r", tag("row", region="&c;"))
    bodies = [
        f"<!DOCTYPE r [{''.join(declarations)}]>{report}" for declarations in orderings
    ]
    assert (
        list(get_failures_by_body(spark, landing, "delivery_regions", bodies).values())
        == [None] * 8
    )
    feed = FEEDS["delivery_regions"]
    responses = get_valid_responses(read_table(spark, landing.path, "payloads"), feed)
    assert values(read_records(responses, feed), "region") == ["it's"] * 8


def test_recursive_or_oversized_entities_invalidate_body_only_if_referenced(
    spark, landing
):
    doctype = f"""<!DOCTYPE r [<!ENTITY a '&b;'><!ENTITY b '&a;'><!ENTITY long '{"x" * 10_000}'>
        <!ENTITY huge '{"&long;" * 10_000}'><!ENTITY plain 'x'>]>"""
    outcomes = {
        "&a;": "malformed",
        "&b;": "malformed",
        "&huge;": "malformed",
        "&plain;": None,
    }
    expected = {
        doctype + tag("r", entity_ref): failure
        for entity_ref, failure in outcomes.items()
    }
    assert get_failures_by_body(spark, landing, "stores", expected) == expected


def test_snapshot_falls_back_to_latest_valid_response(spark, landing):
    for site in (1, 2):
        for name in ("oldest", "older"):
            landing.add("products", [{"id": uid(1), "name": name}], site_id=site)
    for site in (1, 1, 1, 3):
        landing.add("products", '[{"cut', site_id=site)
    landing.add("products", [{"id": uid(1), "name": "failed"}], site_id=2, status=500)
    products = read_current_records(
        read_table(spark, landing.path, "payloads"), FEEDS["products"], "name"
    )
    assert values(products, "site_id", "name") == [(1, "older"), (2, "older")]


def test_direct_child_extraction_ignores_nested_records(spark, landing):
    body = tag(
        "list", tag("productDto", id=uid(1)), tag("old", tag("productDto", id=uid(2)))
    )
    assert values(records(spark, landing, "product_types", body), "id") == [uid(1)]


def test_text_is_preserved_and_repeated_tag_uses_first_value(spark, landing):
    repeats = "<roleCodes/><roleCodes>COOK</roleCodes><roleCodes>COOK</roleCodes><name>2nd</name>"
    employee = tag(
        "employee", repeats, id="A", name=" R&amp;D\t", code="", employee="true"
    )
    parsed = records(spark, landing, "employees", tag("employees", employee))
    columns = [
        "id",
        "name",
        "code",
        "login",
        "employee",
        "role_codes",
        "all_role_codes",
    ]
    assert values(parsed, *columns) == [
        ("a", " R&D\t", "", None, True, "", ["COOK", "COOK"])
    ]


def test_multi_megabyte_body_is_not_truncated(spark, landing):
    long_name = "ж" * 1_000_000
    rows = [
        tag("row", "<extra>1</extra>" * 50_000, region=long_name),
        *[tag("row")] * 20_000,
    ]
    parsed = records(spark, landing, "delivery_regions", tag("report", *rows))
    assert values(parsed, "region") == [""] * 20_000 + [long_name]


def test_validation_errors_propagate_only_from_parent_to_child(spark, landing):
    regions = tag(
        "regions", tag("region", region="North"), tag("region", orderCount="many")
    )
    body = tag("report", tag("row", regions, date="1.3.2025"), tag("row", regions))
    assert values(
        records(spark, landing, "delivery_loyalty", body), "region", "reasons"
    ) == [
        ("North", None),
        ("North", "missing:business_date"),
        ("Неизвестно", "bad_number:region_order_count"),
        ("Неизвестно", "missing:business_date,bad_number:region_order_count"),
    ]


def test_unquoted_json_numbers_preserve_precision(spark, landing):
    body = '[{"sum": 1234567890123456.785}, 7, {"sum": "1.005"}, {"sum": 1e30}]'
    parsed = records(spark, landing, "counteragent_balances", body)
    expected = [
        (1, Decimal("1234567890123456.79")),
        (2, None),
        (3, Decimal("1.01")),
        (4, None),
    ]
    assert values(parsed, "record_position", "sum") == expected


def test_unquoted_json_numbers_preserve_original_text(spark, landing):
    parsed = records(
        spark, landing, "counteragent_balances", '[{"sum": 1.234567890123456785e15}]'
    )
    assert values(parsed, "sum") == [Decimal("1234567890123456.79")]
    body = r'[{"name": "a\\\" 5", "code": 1.10, "num": -2E+3}]'
    parsed = records(spark, landing, "products", body)
    assert values(parsed, "name", "code", "num") == [('a\\" 5', "1.10", "-2E+3")]


def test_invalid_record_lists_all_errors_and_keeps_raw_values(spark, landing):
    session = {"sessionNumber": "4.5", "salesCash": "n/a", "managerId": "m" * 51}
    (row,) = collect_rows(
        records(spark, landing, "cash_shifts", [session]).select("reasons", "raw")
    )
    assert row["reasons"] == "missing:id,bad_integer:session_number,too_long:manager_id"
    assert json.loads(row["raw"]) == session
