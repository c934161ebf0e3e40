"""SQL expressions to validate a JSON feed response and extract its records and next-page link."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from listinglake.functions.sql import quote_column, let, literal

NEXT_LINK = "@odata.nextLink"
ANY_FIELDS = "map<string, string>"

_PARSE_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'rejected')"""
# Randomized so that response content cannot spoof or collide with the sentinel.
_NUMBER_SENTINEL = f"s{secrets.token_hex(8)}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Integers, and decimals whose text survives a JVM parse/format round trip.
_STABLE_NUMBER = (
    r"(?:0|-?[1-9]\d*+)(?![.eE])"
    r"|-?(?![\d.]{17})(?:[1-9]\d{0,6}+|0(?!\.000))\.(?:0|\d++(?<!0))(?![\deE])"
)
_NEXT_UNSTABLE_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_STABLE_NUMBER})*+)({_NUMBER})(?=\s*+[,\]}}])'
)


def record_type(fields: Sequence[str]) -> str:
    """Build an all-string struct type, so that one invalid value cannot corrupt other fields."""
    return f"struct<{', '.join(f'{quote_column(name)}: string' for name in fields)}>"


def parse_page(body: str, record_schema: str) -> str:
    """Parse ``body`` as ``struct(records, next_url)``; null unless it is exactly one JSON object.

    The records are the objects in its ``value`` array. A typical page is parsed once. If that
    fails, it is reparsed item by item to distinguish a truncated body from a complete one that
    contains non-object items.
    """
    parse_items = "from_json({}, 'value array<string>').value".format
    # Prefix strings starting with '{' with a space, or they would look like objects as text.
    padded_body = f"""regexp_replace(body, {literal(r'"(?=\{|\\u007[bB])')}, '" ')"""
    fallback_records = f"""zip_with({parse_items("body")}, {parse_items(padded_body)}, (item, shape) ->
        if(startswith(shape, '{{'), from_json(item, {literal(record_schema)}), NULL))"""
    fast_path = _parse_complete_page(
        f"array<{record_schema}>", f"doc.{_NUMBER_SENTINEL}[0].value"
    )
    return let(
        "body",
        body,
        f"coalesce({fast_path}, {_parse_complete_page('string', fallback_records)})",
    )


def escape_numbers(body: str) -> str:
    """Escape numbers that parsing would reformat, such as ``1.50``, as sentinel-wrapped strings."""
    return f"""regexp_replace({body}, {literal(_NEXT_UNSTABLE_NUMBER)}, '$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"')"""


def unescape_numbers(text: str) -> str:
    """Reverse ``escape_numbers`` on a parsed value, restoring the original number formatting."""
    unescaped = f"""regexp_replace({text}, '"?{_NUMBER_SENTINEL}(.*?){_NUMBER_SENTINEL}"?', '$1')"""
    return f"if(contains({text}, '{_NUMBER_SENTINEL}'), {unescaped}, {text})"


def _parse_complete_page(value_type: str, items: str) -> str:
    # from_json ignores content after the first object, so require a sentinel directly after it.
    wrapped = f"""concat('{{"{_NUMBER_SENTINEL}":[', body, ',{{"{_NUMBER_SENTINEL}":true}}]}}')"""
    envelope = f"struct<value: {value_type}, {quote_column(NEXT_LINK)}: string, {_NUMBER_SENTINEL}: boolean>"
    schema = literal(f"{_NUMBER_SENTINEL} array<{envelope}>, rejected string")
    parts = f"doc.{_NUMBER_SENTINEL}"
    is_complete = f"""doc.rejected IS NULL AND size({parts}) = 2
        AND isnotnull({parts}[0]) AND {parts}[1].{_NUMBER_SENTINEL}"""
    records = f"filter({items}, record -> record IS NOT NULL)"
    page = f"named_struct('records', {records}, 'next_url', {parts}[0].{quote_column(NEXT_LINK)})"
    parsed = f"from_json({wrapped}, {schema}, {_PARSE_OPTIONS})"
    return let("doc", parsed, f"if({is_complete}, {page}, NULL)")
