"""SQL expression builders for parsing JSON response bodies.

Bodies are parsed as variants, so an element of an unexpected type does not invalidate the whole
array, as it would with `from_json`. Numbers are quoted before parsing to preserve their exact text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from tillhouse.feeds.spec import Field, RecordSpec

_END_SENTINEL = "tillhouse_end_mark"
# Captures everything up to the next number outside a string, then that number. The groups never
# backtrack, so the inner character classes need not be possessive. Java matches explicit character
# lists fastest.
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^"0123456789\-]+|"(?:[^"\\]+|\\.)*+")*+)([-+.\deE]++)'
)


def inspect(body: str, spec: RecordSpec, envelope: Sequence[Field] = ()) -> str:
    """Return SQL for an array of one struct: `well_formed`, then each envelope field's raw text.

    The parser ignores trailing content after the first value. To detect it, the body is wrapped
    in an array and followed by a sentinel, which must parse as the second element.
    """
    opening_char = "[" if spec.path == "." else "{"
    parsed_with_sentinel = (
        f"""try_parse_json(concat('[', {body}, ',"{_END_SENTINEL}"]'))"""
    )
    field_exprs = [
        rf"startswith(trim(LEADING ' \t\r\n' FROM {body}), '{opening_char}') "
        f"AND try_variant_get(pair, '$[1]', 'string') <=> '{_END_SENTINEL}' AS well_formed",
        *(
            f"try_variant_get(pair, '$[0].{'.'.join(field.steps)}', 'string') AS wire_{field.name}"
            for field in envelope
        ),
    ]
    return f"transform(array({parsed_with_sentinel}), pair -> struct({', '.join(field_exprs)}))"


def records(body: str, spec: RecordSpec) -> str:
    """Return SQL for a well-formed body's record array, which is null if its key is missing."""
    path = "$" if spec.path == "." else f"$.{spec.path}"
    quoted_body = f"""regexp_replace({body}, r'{_UNQUOTED_NUMBER_PATTERN}', '$1"$2"')"""
    return f"try_variant_get(try_parse_json({quoted_body}), '{path}', '{_array_type(spec)}')"


def resolved(body: str) -> str:
    """Return the body unchanged, since JSON has no declarations to resolve."""
    return body


def children(record: str, spec: RecordSpec) -> str:
    """Return SQL for a record's array of child records."""
    return f"{record}.{spec.children.path}"


def field_text(record: str, spec: RecordSpec, field: Field) -> str:
    """Return SQL for a field's raw text, which is null if the field is missing or JSON null."""
    value = ".".join([record, *field.steps])
    return f"to_json({value})" if field.form.json_literal else value


def _array_type(spec: RecordSpec) -> str:
    leaf_fields = [
        (field.steps, "variant" if field.form.json_literal else "string")
        for field in spec.fields
    ]
    if spec.children:
        leaf_fields.append(([spec.children.path], _array_type(spec.children)))
    return f"array<{_struct_type(leaf_fields)}>"


def _struct_type(leaf_fields: Iterable[tuple[Sequence[str], str]]) -> str:
    field_types, nested_fields = {}, defaultdict(list)
    for (key, *subpath), sql_type in leaf_fields:
        if subpath:
            nested_fields[key].append((subpath, sql_type))
        else:
            field_types[key] = sql_type
    field_types |= {
        key: _struct_type(subfields) for key, subfields in nested_fields.items()
    }
    return f"struct<{', '.join(f'{key}: {sql_type}' for key, sql_type in field_types.items())}>"
