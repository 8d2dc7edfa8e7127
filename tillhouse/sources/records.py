"""Parse valid responses into typed, validated records.

In addition to the response columns and the declared columns, each record has:

    record_position, child_position   its 1-based position in the response and in its parent
    landed                            a struct that sorts in ingestion order
    wire_<column>                     each field's raw text
    reasons                           validation errors, such as `missing:id`; null if it is valid
    raw                               the raw field values as a JSON object
    children                          its unparsed child records, if they have their own table

Catalyst prunes any of these columns that the caller does not use.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.feeds.spec import DerivedColumn, Feed, Field, RecordSpec
from tillhouse.functions.parsing import non_blank, strip
from tillhouse.operators.keys import Keep, deduplicate_by_key
from tillhouse.sources.responses import (
    get_body_parser,
    get_valid_responses,
    get_latest_valid_responses,
    repartition_responses,
)

_FIELD_ERROR_TYPE = (
    "struct<record_level string, field_name string, reason string, text string>"
)


def read_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse all records from the given valid responses, including records that fail validation."""
    spec = feed.records
    records = _parse_parents(responses, feed)
    if feed.flattened:
        return _add_derived_columns(
            _flatten_children(records, feed), spec.derived + feed.flattened.derived
        )
    return _add_derived_columns(
        records, [*spec.derived, DerivedColumn("child_position", "int", "NULL")]
    )


def read_children(
    parents: DataFrame, feed: Feed, keep_childless: bool = False
) -> DataFrame:
    """Parse all child records, including invalid ones, retaining their parent's columns.

    With `keep_childless`, a parent without children produces one row with a null `child_position`.
    """
    children = _parse_children(parents.drop("reasons", "raw"), feed, keep_childless)
    return _add_derived_columns(children, feed.records.children.derived)


def find_field_errors(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per invalid or missing field in the responses' records and child records.

    Each row has `site_id`, `feed`, `payload_id`, `record_level`, `field_name`, `reason` and, for
    invalid values, the raw `text`.
    """

    def build_errors_sql(spec: RecordSpec, level: str) -> str:
        error_exprs = [f"cast(NULL AS {_FIELD_ERROR_TYPE})"]
        for field in (field for field in spec.fields if field.can_reject):
            raw_text = f"nullif(wire_{field.name}, '')"
            has_error = f"contains(reasons || ',', ':{field.name},')"
            error_exprs.append(
                f"""CASE WHEN {has_error} THEN struct(
                '{level}' AS record_level, '{field.path}' AS field_name,
                if({raw_text} IS NULL, 'missing', 'junk') AS reason, {raw_text} AS text) END"""
            )
        # Deduplicate, since columns parsed from the same source field report the same error.
        distinct_errors = (
            f"array_distinct(array_compact(array({', '.join(error_exprs)})))"
        )
        return f"if(reasons IS NULL, array(), {distinct_errors})"

    feed = replace(feed, records=_prune_to_validated_fields(feed.records))
    rows = _parse_parents(responses, feed)
    errors_expr = build_errors_sql(feed.records, "record")
    if child_spec := feed.records.children:
        parents = rows.selectExpr("* EXCEPT (reasons, raw)", f"{errors_expr} AS own")
        rows = _parse_children(parents, feed, keep_childless=True)
        child_errors_expr = f"if(child_position IS NULL, array(), {build_errors_sql(child_spec, 'child')})"
        errors_expr = (
            f"concat(if(child_position > 1, array(), own), {child_errors_expr})"
        )
    return rows.selectExpr("site_id", "feed", "payload_id", f"inline({errors_expr})")


def child_text_sql(feed: Feed, child: str, column: str) -> str:
    """Return SQL for the raw text of a field in an element of `children`."""
    spec = feed.records.children
    field = next(field for field in spec.fields if field.name == column)
    return get_body_parser(feed).field_text(child, spec, field)


def filter_accepted(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Return the valid records that satisfy the spec's `keep` predicate."""
    return filter_without_pushdown(records, f"reasons IS NULL AND ({spec.keep})")


def filter_without_pushdown(records: DataFrame, condition: str) -> DataFrame:
    """Filter on parsed values without predicate pushdown.

    Catalyst would push a `where` below the projection and evaluate the parsing expressions twice.
    """
    return records.selectExpr(
        "*", f"explode(if({condition}, array(1), NULL)) AS kept"
    ).drop("kept")


def read_valid_records(responses: DataFrame, feed: Feed) -> DataFrame:
    return filter_accepted(read_records(responses, feed), feed.records)


def read_valid_children(parents: DataFrame, feed: Feed) -> DataFrame:
    return filter_accepted(read_children(parents, feed), feed.records.children)


def read_current_records(payloads: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Read valid records from each site's latest valid response, keeping the first per key.

    Selects `site_id`, the key columns, `landed` and the given SQL expressions.
    """
    records = read_valid_records(get_latest_valid_responses(payloads, feed), feed)
    rows = records.selectExpr("site_id", *feed.records.key, "landed", *columns)
    return deduplicate_by_key(rows, feed.key, "first", "landed") if feed.key else rows


def read_deduplicated_records(
    payloads: DataFrame, feed: Feed, keep: Keep, *columns: str
) -> DataFrame:
    """Return the first or last valid record per key across all valid responses.

    Selects `site_id`, the key columns, `landed` and the given SQL expressions.
    """
    records = read_valid_records(
        get_valid_responses(repartition_responses(payloads, feed), feed), feed
    )
    return deduplicate_by_key(
        records.selectExpr(*feed.key, "landed", *columns), feed.key, keep, "landed"
    )


def parse_fields(
    rows: DataFrame,
    passthrough_columns: Sequence[str],
    spec: RecordSpec,
    field_exprs: Mapping[Field, str],
) -> DataFrame:
    """Parse and validate fields, given SQL expressions that extract their raw text from `rows`."""
    if spec.strip_fields:
        field_exprs = {
            field: strip(non_blank(expr)) for field, expr in field_exprs.items()
        }
    raw_rows = rows.selectExpr(
        *passthrough_columns,
        *(f"{expr} AS wire_{field.name}" for field, expr in field_exprs.items()),
    )
    parsed_rows = raw_rows.selectExpr(
        "*",
        *(
            f"{field.form.parse(f'wire_{field.name}')} AS {field.name}"
            for field in field_exprs
        ),
    )
    checks_sql = ", ".join(
        [
            "NULL",
            *(check for field in field_exprs for check in _validation_exprs(field)),
        ]
    )
    raw_struct_args = {
        field.path: f"'{field.path}', wire_{field.name}" for field in field_exprs
    }
    return parsed_rows.selectExpr(
        *raw_rows.columns,
        *(_with_default(field) for field in field_exprs),
        f"nullif(concat_ws(',', {checks_sql}), '') AS reasons",
        f"to_json(named_struct({', '.join(raw_struct_args.values())})) AS raw",
    )


def _prune_to_validated_fields(spec: RecordSpec) -> RecordSpec:
    """Prune the spec to the fields and children that can fail validation.

    At least one field is retained so that records can still be parsed.
    """
    fields = [field for field in spec.fields if field.can_reject] or spec.fields[:1]
    child_spec = spec.children and _prune_to_validated_fields(spec.children)
    if child_spec and not any(field.can_reject for field in child_spec.fields):
        child_spec = None
    return replace(spec, columns=tuple(fields), children=child_spec)


def _validation_exprs(field: Field) -> Iterator[str]:
    name = field.name
    raw_column = f"wire_{field.name}"
    if field.required:
        yield f"CASE WHEN {raw_column} IS NULL OR {raw_column} = '' THEN 'missing:{name}' END"
    if field.form.junk_reason:
        reason = f"{field.form.junk_reason}:{name}"
        yield f"CASE WHEN {name} IS NULL AND {raw_column} <> '' THEN '{reason}' END"
    if field.max_length:
        yield f"CASE WHEN length({raw_column}) > {field.max_length} THEN 'too_long:{name}' END"


def _with_default(field: Field) -> str:
    if field.form.default is None:
        return field.name
    return f"coalesce({field.name}, {field.form.default}) AS {field.name}"


def _parse_parents(responses: DataFrame, feed: Feed) -> DataFrame:
    spec, parser = feed.records, get_body_parser(feed)
    records_expr = parser.records("body", spec)
    position_expr = "index + 1 AS record_position"
    passthrough_columns = [column for column in responses.columns if column != "body"]
    exploded = responses.selectExpr(
        *passthrough_columns, f"posexplode({records_expr}) AS (index, record)"
    )
    passthrough_columns += [
        position_expr,
        f"struct(fetched_at, payload_id, {position_expr}) AS landed",
    ]
    if spec.children:
        passthrough_columns.append(f"{parser.children('record', spec)} AS children")
    field_exprs = {
        field: parser.field_text("record", spec, field) for field in spec.fields
    }
    return parse_fields(exploded, passthrough_columns, spec, field_exprs)


def _parse_children(parents: DataFrame, feed: Feed, keep_childless: bool) -> DataFrame:
    spec = feed.records.children
    parser = get_body_parser(feed)
    generator = "posexplode_outer" if keep_childless else "posexplode"
    passthrough_columns = [
        name for name in parents.columns if name not in ("children", "child_position")
    ]
    # Exploding the column directly would make Catalyst infer a filter that evaluates it twice.
    exploded = parents.selectExpr(
        *passthrough_columns,
        f"{generator}(coalesce(children, array())) AS (index, child)",
    )
    field_exprs = {
        field: parser.field_text("child", spec, field) for field in spec.fields
    }
    return parse_fields(
        exploded,
        [*passthrough_columns, "index + 1 AS child_position"],
        spec,
        field_exprs,
    )


def _flatten_children(parents: DataFrame, feed: Feed) -> DataFrame:
    """Flatten to one row per child. Childless parents are kept only if invalid, for quarantine."""
    parents = parents.withColumnsRenamed(
        {"reasons": "parent_reasons", "raw": "parent_raw"}
    )
    rows = _parse_children(parents, feed, keep_childless=True).selectExpr(
        "* EXCEPT (parent_raw, reasons, raw)",
        "nullif(concat_ws(',', parent_reasons, reasons), '') AS reasons",
        """concat('{"parent":', parent_raw, ',"child":', raw, '}') AS raw""",
    )
    keep_condition = "child_position IS NOT NULL OR parent_reasons IS NOT NULL"
    return filter_without_pushdown(rows, keep_condition).drop("parent_reasons")


def _add_derived_columns(
    records: DataFrame, columns: Sequence[DerivedColumn]
) -> DataFrame:
    derived_exprs = {
        column.name: f"cast({column.sql} AS {column.sql_type})" for column in columns
    }
    return records.selectExpr(
        *(name for name in records.columns if name not in derived_exprs),
        *(f"{sql} AS {name}" for name, sql in derived_exprs.items()),
    )
