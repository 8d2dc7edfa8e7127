"""SQL expression builders for parsing XML response bodies with `from_xml`.

These work around several `from_xml` limitations. It requires the exact path to a record, but
wrapper tags vary by server. It ignores content after the first root element. It does not expand
declared entities. It also matches tags case-insensitively unless the session is case-sensitive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from tillhouse.feeds.spec import Field, RecordSpec

_READ_OPTIONS = "map('ignoreSurroundingSpaces', 'false', 'excludeAttribute', 'true')"

# Guard against entity expansion attacks: a body that would exceed this size is left malformed.
_MAX_ENTITY_BYTES = 1 << 26

_END_SENTINEL = "tillhouse_end_mark"
_NON_ELEMENT_MARKUP = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_PROLOG = rf"\A(?:[^<]++|{_NON_ELEMENT_MARKUP}|<!)*+"
_EPILOG = r"(?:\s|<!--.*?-->|<\?.*?\?>)*+\z"
_ATTRIBUTES = r'(?=[\s/>])(?:[^/>"\x27]++|"[^"]*+"|\x27[^\x27]*+\x27)*+'


def inspect(body: str, spec: RecordSpec, envelope: Sequence[Field] = ()) -> str:
    """Build SQL for a single-struct array: `well_formed`, then each envelope field's raw text.

    A sentinel is inserted before the body's last end tag. It parses as a child of the root only
    if that tag closes the first root, which detects trailing text or a second document.
    """
    schema_fields = _schema_fields(
        [[_END_SENTINEL], *(field.steps for field in envelope)]
    )
    root = _from_xml(
        _with_end_sentinel(body), [*schema_fields, "_corrupt_record string"]
    )
    values = [
        f"root.{_END_SENTINEL} IS NOT NULL AND root._corrupt_record IS NULL AS well_formed",
        *(
            f"{_field_path_sql('root', field)} AS wire_{field.name}"
            for field in envelope
        ),
    ]
    return f"transform(array({root}), root -> struct({', '.join(values)}))"


def records(body: str, spec: RecordSpec) -> str:
    """Build SQL for the array of records in a well-formed body, in document order."""
    if _is_direct_child(spec):
        return f"{_from_xml(body, [_array_field_ddl(spec)])}.{_tag(spec)}"
    elements = (
        f"array({body})" if spec.path == "." else outermost_elements(body, _tag(spec))
    )
    fields = _from_xml("xml", record_schema_fields(spec))
    return f"transform({elements}, xml -> struct({fields} AS fields, xml))"


def children(record: str, spec: RecordSpec) -> str:
    """Build SQL for the array of a record's child records."""
    if _is_direct_child(spec.children):
        return f"{_fields_sql(record, spec)}.{_tag(spec.children)}"
    return records(f"{record}.xml", spec.children)


def field_text(record: str, spec: RecordSpec, field: Field) -> str:
    """Build SQL for a field's raw text: null if missing, or an array if the field is repeated."""
    if not field.path.startswith("//"):
        return _field_path_sql(_fields_sql(record, spec), field)
    matched_xml = (
        f"array_join({outermost_elements(f'{record}.xml', field.steps[0])}, '')"
    )
    parsed = _from_xml(
        f"concat('<found>', {matched_xml}, '</found>')", _schema_fields([field.steps])
    )
    return _field_path_sql(parsed, field)


def outermost_elements(xml: str, tag: str, with_root: bool = False) -> str:
    """Build SQL to extract each outermost `tag` element as text, at any depth below the root.

    The XML must be well-formed. Usually these elements have no attributes or nesting, and no other
    content can be mistaken for their tags. A fast path then splits on their start tags instead of
    scanning every tag.
    """
    if with_root:
        return _outermost_by_depth(xml, tag, with_root)
    parts = "slice(parts, 2, size(parts) - 1)"
    root_is_first = r"parts[0] RLIKE r'\A[^<]*+(?:<\?[^<>]*\?>[^<]*+)?<[^!?]'"
    is_closed = f"startswith(part, '>') AND contains(part, '</{tag}>') AND NOT contains(part, '?>')"
    can_split = f"{root_is_first} AND NOT contains(whole, '<!') AND forall({parts}, part -> {is_closed})"
    element = f"concat('<{tag}', substring_index(part, '</{tag}>', 1), '</{tag}>')"
    fallback = _outermost_by_depth("whole", tag, with_root)
    elements = f"if({can_split}, transform({parts}, part -> {element}), {fallback})"
    return _let(
        "whole", xml, _let("parts", rf"split(whole, r'<{tag}(?=[\s/>])')", elements)
    )


def _outermost_by_depth(xml: str, tag: str, with_root: bool) -> str:
    """Build the general-case SQL for `outermost_elements`, valid for any well-formed XML.

    The XML is split after every start and end tag of that name. The k-th start tag (zero-based) is
    at depth 0 if and only if it ends piece 2k, and the next such piece bounds its element.
    """
    skip_pattern = rf"[^<]++|<(?!/?{tag}[\s/>]|[!?])[^<]*+|{_NON_ELEMENT_MARKUP}"
    root_pattern = rf"(?:{_PROLOG}{'' if with_root else '<'})?+"
    piece_pattern = rf"(?s)\G{root_pattern}(?:{skip_pattern})*+</?{tag}{_ATTRIBUTES}/?>"
    pieces = f"""flatten(transform(regexp_extract_all({xml}, r'{piece_pattern}', 0), piece -> if(
        endswith(piece, '/>'),
        array(left(piece, length(piece) - 2) || '>', '</{tag}>'),
        array(piece)
    )))"""
    start_indices = """filter(
        transform(pieces, (piece, n) -> if(substring_index(piece, '<', -1) LIKE '/%', -1, n)),
        n -> n >= 0)"""
    elements = f"""transform(starts, (start, k) -> '<{tag}>' || array_join(
        slice(pieces, start + 2, coalesce(get(starts, k + 1), size(pieces)) - start - 1), ''))"""
    outermost_indices = f"filter({start_indices}, (n, k) -> n = 2 * k)"
    return _let("pieces", pieces, _let("starts", outermost_indices, elements))


def resolved(body: str) -> str:
    """Build SQL to expand the entities declared in a body. External entities are never read.

    Each entity is substituted in turn into later declarations and the body. Later substitutions
    cannot reintroduce it, so one pass handles any nesting depth and declaration order. Circular
    entities and those over the size limit stay unexpanded, so a body that uses them is malformed.
    """
    declaration_pattern = r'<!ENTITY\s+([^\s%\\]+)\s+(["\x27])((?s:.*?))\2\s*>'
    names, values = (
        f"regexp_extract_all({body}, r'{declaration_pattern}', {group})"
        for group in (1, 3)
    )
    skip_pattern = rf'[^<&]++|{_NON_ELEMENT_MARKUP}|<!ENTITY\s++\S++\s++(?:"[^"]*+"|\x27[^\x27]*+\x27)|<'
    ref_pattern = rf"r'(?s)\G((?:{skip_pattern}|(?!\Q' || entity || r'\E)&)*+)&[^;]++;'"
    value = "pending[0]"
    rest = "slice(pending, 2, size(pending) - 1)"
    ref_count = f"if(contains(text, entity), regexp_count(text, {ref_pattern}), 0)"
    expanded_bytes = f"""aggregate({rest}, 0L,
        (total, text) -> total + octet_length(text) + {ref_count} * bigint(octet_length({value})))"""
    escaped_value = rf"regexp_replace({value}, r'[\\$\d]', r'\\$0')"
    replaced = f"regexp_replace(text, {ref_pattern}, '$1' || {escaped_value})"
    expanded = f"""aggregate(
        transform({names}, name -> '&' || name || ';'),
        concat({values}, array({body})),
        (pending, entity) -> if({expanded_bytes} > {_MAX_ENTITY_BYTES}, {rest},
            transform({rest}, text -> if(contains(text, entity), {replaced}, text))))[0]"""
    return f"if(contains({body}, '!ENTITY'), {expanded}, {body})"


def record_schema_fields(spec: RecordSpec) -> list[str]:
    """Return a record's raw DDL fields. All are arrays, or Spark would keep only the last repeat."""
    schema_fields = _schema_fields(
        field.steps for field in spec.fields if not field.path.startswith("//")
    )
    if spec.children and _is_direct_child(spec.children):
        schema_fields.append(_array_field_ddl(spec.children))
    return schema_fields


def _with_end_sentinel(body: str) -> str:
    # Fast path: nearly every body ends in a plain end tag, which a reverse search finds quickly.
    tail = f"substring_index({body}, '</', -1)"
    head = f"string(substring(binary({body}), 1, octet_length({body}) - octet_length({tail}) - 2))"
    empty_root_pattern = rf"(?s)({_PROLOG}<([^\s/>]++){_ATTRIBUTES})/>"
    normalized = f"regexp_replace({body}, r'{empty_root_pattern}', '$1></$2>')"
    return (
        rf"CASE WHEN {tail} RLIKE r'\A[^\s<>]+(?<![-?])\s*>\s*\z' "
        f"THEN concat({head}, '<{_END_SENTINEL}/></', {tail}) "
        f"ELSE regexp_replace({normalized}, r'(?s)</[^<>]++>{_EPILOG}', '<{_END_SENTINEL}/>$0') END"
    )


def _from_xml(xml: str, schema_fields: Sequence[str]) -> str:
    schema = f"struct<{', '.join(schema_fields)}>"
    if tags := sorted(set(re.findall(r"(\w+) array<", schema)) - {_END_SENTINEL}):
        xml = _escape_case_collisions(xml, tags)
    return f"from_xml({xml}, '{schema}', {_READ_OPTIONS})"


def _escape_case_collisions(xml: str, tags: Sequence[str]) -> str:
    """Build SQL to prefix an underscore to tag names that differ from one of `tags` only by case."""
    tag_pattern = rf"(?:{'|'.join(tags)})[\s/>]"
    skip_pattern = rf"[^<]++|</?+(?:{tag_pattern}|(?![!?]|(?iu){tag_pattern}))[^<]*+|{_NON_ELEMENT_MARKUP}|<!"
    escaped = rf"regexp_replace(source, r'(?s)\G((?:{skip_pattern})*+</?)', '$1_')"
    # Case collisions are rare, and checking for one is much cheaper than walking all tags.
    has_collision = f"source RLIKE r'<(?!/|{tag_pattern})(?iu){tag_pattern}'"
    return _let("source", xml, f"if({has_collision}, {escaped}, source)")


def _let(name: str, value: str, result: str) -> str:
    """Build SQL that binds `value` to `name` in `result`, so the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _schema_fields(paths: Iterable[Sequence[str]]) -> list[str]:
    subpaths_by_tag = defaultdict(list)
    for tag, *rest in paths:
        subpaths_by_tag[tag] += [rest] if rest else []
    return [
        (
            f"{tag} array<struct<{', '.join(_schema_fields(subpaths))}>>"
            if subpaths
            else f"{tag} array<string>"
        )
        for tag, subpaths in subpaths_by_tag.items()
    ]


def _field_path_sql(struct: str, field: Field) -> str:
    matches = f"{struct}.{field.steps[0]}"
    for step in field.steps[1:]:
        if field.form.repeated:
            matches = f"flatten(array_compact({matches}.{step}))"
        else:
            matches = f"get({matches}, 0).{step}"
    return matches if field.form.repeated else f"get({matches}, 0)"


def _array_field_ddl(spec: RecordSpec) -> str:
    return f"{_tag(spec)} array<struct<{', '.join(record_schema_fields(spec))}>>"


def _fields_sql(record: str, spec: RecordSpec) -> str:
    return record if _is_direct_child(spec) else f"{record}.fields"


def _is_direct_child(spec: RecordSpec) -> bool:
    return spec.path == f"/{_tag(spec)}"


def _tag(spec: RecordSpec) -> str:
    return spec.path.lstrip("/")
