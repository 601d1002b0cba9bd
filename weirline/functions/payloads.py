"""Expressions for base64-encoded stream payloads and the JSON objects they contain."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_size,
    base64,
    ceil,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_to_binary,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from weirline.functions.forms import matches
from weirline.functions.text import contains_any

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Captures the text before the next unquoted number, then the number itself.
_NEXT_BARE_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?=\s*+[,\]}}])'
)
# Matches a brace or a string. A key match includes its colon, and its value if that is a string.
_BRACE_OR_STRING = rf"[{{}}]|{_JSON_STRING}(?:\s*+:(?:\s*+{_JSON_STRING})?)?"
# Tags content injected into a document before parsing. Random, so that producers cannot predict it.
_SENTINEL = f"m{uuid4().hex[:12]}"


def decode_base64(data: Column) -> Column:
    """Decode padded base64 to a UTF-8 string, returning null for invalid input."""
    decoded = try_to_binary(data, lit("base64"))
    # The decoder tolerates whitespace and missing padding, so check the length to reject them.
    has_valid_length = octet_length(data) == 4 * ceil(octet_length(decoded) / 3)
    return try_validate_utf8(when(has_valid_length, decoded).cast("string"))


def encode_base64(text: Column) -> Column:
    """Encode a string as padded base64 without line breaks."""
    return replace(base64(text.cast("binary")), lit("\r\n"), lit(""))


def _wrap_in_json_array(document: Column) -> Column:
    """Wrap the document in a JSON array, followed by an object keyed by the sentinel.

    The parser ignores trailing content after a top-level value, but rejects it inside an array. It also
    converts unquoted numbers to doubles, so they are quoted and tagged, and the sentinel object records
    this. Quoting costs more than parsing, so it is skipped when every key has a string value.
    """
    stripped = replace(replace(document, lit('": "'), lit('"')), lit('":"'), lit('"'))
    may_have_numbers = stripped.contains('":') | contains_any(
        document, [" :", "\t:", "\n:", "\r:"]
    )

    def wrap(text: Column, flag: str) -> Column:
        return concat(lit("["), text, lit(f',{{"{_SENTINEL}":"{flag}"}}]'))

    quoted = regexp_replace(document, _NEXT_BARE_NUMBER, f'$1"{_SENTINEL}$2"')
    return when(may_have_numbers, wrap(quoted, "quoted")).otherwise(wrap(document, ""))


def _restore_json_value(value: Column) -> Column:
    """Strip sentinels from a parsed value and unquote the numbers in nested arrays and objects."""
    return when(
        value.contains(_SENTINEL),
        regexp_replace(value, f'"?{_SENTINEL}([^"]*+)"?', "$1"),
    ).otherwise(value)


def _deduplicate_keys(members: Column) -> Column:
    keys = map_keys(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    deduped = F.filter(map_entries(members), is_last_occurrence)
    return when(size(array_distinct(keys)) == size(keys), members).otherwise(
        map_from_entries(deduped)
    )


def json_object(document: Column, fields: Sequence[str] | None = None) -> Column:
    """Parse a JSON object's members as strings. Return null unless the document is exactly one complete object.

    If ``fields`` is given, the result is a struct of those fields. Otherwise it is a map of all members,
    which distinguishes missing keys from null values. Numbers keep their original representation, and
    the last value is used for duplicate keys.
    """

    def extract_members(values: Column) -> Column:
        if fields is None:
            members = _deduplicate_keys(values[0])
            restored = transform_values(
                members, lambda _, value: _restore_json_value(value)
            )
        else:
            members = struct(*[values[0][name].alias(name) for name in fields])
            restored = struct(
                *[_restore_json_value(values[0][name]).alias(name) for name in fields]
            )
        return when(values[1][_SENTINEL] == "quoted", restored).otherwise(members)

    if fields is None:
        schema = MapType(StringType(), StringType())
    else:
        schema = StructType(
            [StructField(name, StringType()) for name in [*fields, _SENTINEL]]
        )
    is_object = document.startswith("{") | document.rlike(r"\A\s*+\{")
    parsed = array(
        from_json(
            when(is_object, _wrap_in_json_array(document)),
            ArrayType(schema),
            _STRICT_JSON,
        )
    )
    valid = F.filter(
        parsed,
        lambda values: (array_size(values) == 2)
        & get(values, 1)[_SENTINEL].isNotNull(),
    )
    return get(transform(valid, extract_members), 0)


def is_json_string(document: Column, members: Column, key: str) -> Column:
    """Return whether the value of ``key`` is a string in the source JSON. ``members`` is the parsed document.

    The document is only reparsed for values that could also be another JSON type. The faster variant parser
    rejects documents with duplicate keys, so those fall back to a token scan.
    """
    value = members[key]
    is_ambiguous = matches(value, rf"{_JSON_NUMBER}|true|false|(?s:[\[{{].*)")
    json_type = schema_of_variant(
        try_variant_get(try_parse_json(document), f"$['{key}']", "variant")
    )
    return value.isNotNull() & (
        ~is_ambiguous
        | coalesce(json_type == "STRING", _last_value_is_string(document, key))
    )


def _last_value_is_string(document: Column, key: str) -> Column:
    """Return whether the last top-level occurrence of ``key`` has a string value."""

    def scan_token(acc: Column, token: Column) -> Column:
        is_text = ~token.endswith(":")
        depth = acc["depth"]
        member = concat(lit("{"), token, when(is_text, "}").otherwise("0}"))
        is_match = (depth == 1) & get_json_object(member, f"$['{key}']").isNotNull()
        next_depth = depth + (token == "{").cast("int") - (token == "}").cast("int")
        return struct(
            next_depth.alias("depth"),
            when(is_match, is_text).otherwise(acc["is_text"]).alias("is_text"),
        )

    initial = struct(lit(0).alias("depth"), lit(False).alias("is_text"))
    return aggregate(
        regexp_extract_all(document, lit(_BRACE_OR_STRING), 0), initial, scan_token
    )["is_text"]
