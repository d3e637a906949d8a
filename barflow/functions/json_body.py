"""Parse response bodies using Spark's JSON parser and explicit schemas.

A *series* is an array of ``(key, value)`` pairs: an entry's date string and a struct of its five string fields.
``from_json`` preserves key order and duplicate keys, so the series matches what the service sent.
"""

from barflow.functions.sql_text import identifier, let
from barflow.schemas import ERROR_KEYS, SERIES_KEY, API_FIELD_NAMES

_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unreadable')"
)
_END_SENTINEL = "end_of_body"
_SERIES_FIELD = identifier(SERIES_KEY)
_MEMBERS_SCHEMA = "MAP<STRING, STRING>"
_FIELDS_SCHEMA = (
    "STRUCT<"
    + ", ".join(f"{identifier(name)}: STRING" for name in API_FIELD_NAMES.values())
    + ">"
)
# Matches an unquoted JSON number after a key. A quote that follows a word character must be a closing quote.
_UNQUOTED_NUMBER_PATTERN = r'"(?<=\w")[ \t\r\n]*+:[ \t\r\n]*+(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])'
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE])"
# Captures everything since the previous match (consuming strings whole), then the next number. Assumes valid JSON.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def _parse_strict_object(body: str, schema: str) -> str:
    """Parse the body with ``schema``; null unless it is exactly one JSON object matching that schema.

    ``from_json`` ignores trailing content after the first value, so the body is wrapped in an array whose
    second and last element must be a sentinel. The sentinel holds the body's MD5 digest, so the body cannot
    forge it.
    """
    wrapped = (
        f"""'{{"items":[' || {body} || ',{{"{_END_SENTINEL}":"' || digest || '"}}]}}'"""
    )
    parsed = (
        f"from_json({wrapped}, 'items ARRAY<{schema}>, unreadable STRING', {_OPTIONS})"
    )
    is_valid = f"doc.unreadable IS NULL AND size(doc.items) = 2 AND get(doc.items, 1).{_END_SENTINEL} = digest"
    return let(
        "digest",
        f"md5({body})",
        let("doc", parsed, f"if({is_valid}, doc.items[0], NULL)"),
    )


def _is_non_empty_object(text: str) -> str:
    """Check whether a string map value is a non-empty object. Relies on Spark reserialising it without whitespace."""
    return f"""startswith({text}, '{{"')"""


def parse_top_level_members(body: str) -> str:
    """Parse the body's top-level members into a string map; null unless the body is a single JSON object."""
    return _parse_strict_object(body, _MEMBERS_SCHEMA)


def get_last_value(mapping: str, key: str) -> str:
    """Return the value for ``key``, or null. Duplicate keys resolve to the last value, as in common JSON parsers."""
    pos_from_end = f"int(array_position(reverse(map_keys({mapping})), {key}))"
    return f"get(map_values({mapping}), size({mapping}) - {pos_from_end})"


def extract_raw_member(body: str, key: str) -> str:
    """Extract a member of a valid body like :func:`get_last_value`, preserving numbers exactly as written.

    The parser would convert numbers to doubles, so they are temporarily quoted and tagged with the body's digest.
    """
    tagged = (
        f"""regexp_replace({body}, r'{_NEXT_NUMBER_PATTERN}', '$1"' || tag || '$2"')"""
    )
    value = let(
        "members",
        f"from_json({tagged}, '{_MEMBERS_SCHEMA}')",
        get_last_value("members", key),
    )
    untagged = (
        f"""replace(regexp_replace({value}, '"' || tag || '([^"]*)"', '$1'), tag)"""
    )
    return let("tag", f"md5({body})", untagged)


def has_series(body: str, members: str) -> str:
    """Check whether the series key holds an object with at least one entry."""
    # In the members map a JSON-encoded string looks like an object, but it requires a backslash in the body.
    as_object = (
        f"from_json({body}, '{_SERIES_FIELD} STRUCT<>', {_OPTIONS}).{_SERIES_FIELD}"
    )
    is_object = rf"(NOT contains({body}, r'\') OR {as_object} IS NOT NULL)"
    return f"coalesce({_is_non_empty_object(get_last_value(members, repr(SERIES_KEY)))} AND {is_object}, false)"


def parse_regular_series(body: str) -> str:
    """Parse the series in a single pass; null unless the response is successful and all entries are objects."""
    # Unlike other types, VARIANT distinguishes a null value from a missing key.
    error_keys = [identifier(key) for key in ERROR_KEYS.values()]
    fields = [
        f"{_SERIES_FIELD}: MAP<STRING, {_FIELDS_SCHEMA}>",
        *(f"{key}: VARIANT" for key in error_keys),
    ]
    schema = f"STRUCT<{', '.join(fields)}, {_END_SENTINEL}: STRING>"
    is_success = " AND ".join(
        [
            f"size(top.{_SERIES_FIELD}) > 0",
            *(f"top.{key} IS NULL" for key in error_keys),
        ]
    )
    return let(
        "top",
        _parse_strict_object(body, schema),
        f"if({is_success}, map_entries(top.{_SERIES_FIELD}), NULL)",
    )


def parse_irregular_series(members: str) -> str:
    """Parse the series entry by entry, so that a non-object entry gets null fields without failing the rest."""
    entries = f"map_entries(from_json(written, '{_MEMBERS_SCHEMA}'))"
    # Mask escape sequences so that a JSON-encoded string cannot be mistaken for an object.
    masked_values = rf"map_values(from_json(regexp_replace(written, r'\\.', '_'), '{_MEMBERS_SCHEMA}'))"
    fields = f"if({_is_non_empty_object('shape')}, from_json(item.value, '{_FIELDS_SCHEMA}'), NULL)"
    series = f"zip_with({entries}, {masked_values}, (item, shape) -> struct(item.key AS key, {fields} AS value))"
    return let("written", get_last_value(members, repr(SERIES_KEY)), series)


def quote_bare_numbers(body: str) -> str:
    """Quote the body's unquoted numbers if the parser would otherwise convert any of them to a double."""
    quoted = f"""regexp_replace({body}, r'{_UNQUOTED_NUMBER_PATTERN}', '":"$1"')"""
    return f"if({body} RLIKE r'{_LOSSY_NUMBER_PATTERN}', {quoted}, {body})"


def _build_entry_struct(key: str, pos: str, fields: str) -> str:
    columns = ", ".join(
        f"{fields}.{identifier(api_name)} AS {name}_text"
        for name, api_name in API_FIELD_NAMES.items()
    )
    return f"struct({key} AS date_text, {pos} AS pos, {columns})"


def extract_entries(series: str) -> str:
    """Return the entries as structs of ``date_text``, ``pos`` and the five ``*_text`` fields, in document order."""
    return f"transform({series}, (item, place) -> {_build_entry_struct('item.key', 'place', 'item.value')})"


def deduplicate_entries_by_date(series: str) -> str:
    """Return the last entry for each date, newest date first, in the format of :func:`extract_entries`."""
    is_first_for_date = "NOT item.date_text <=> get(ordered, place - 1).date_text"
    sorted_entries = f"sort_array({extract_entries(series)}, false)"
    return let(
        "ordered",
        sorted_entries,
        f"filter(ordered, (item, place) -> {is_first_for_date})",
    )


def take_first_entries(series: str, count: int) -> str:
    """Return the first ``count`` distinct entries. A duplicate key keeps its first position and its last value."""
    keys = f"slice(array_distinct({series}.key), 1, {count})"
    last_fields = (
        f"element_at({series}, -int(array_position(reverse({series}.key), name))).value"
    )
    return f"transform({keys}, (name, place) -> {let('found', last_fields, _build_entry_struct('name', 'place', 'found'))})"
