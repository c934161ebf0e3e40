"""Strict conversion between strings and typed values.

Spark's casts are lenient: they trim whitespace and accept ``y`` as true and ``1d`` as a number, yet
reject ``3.0`` as an integer. These conversions validate the format before casting. Invalid input
becomes null and never raises.
"""

from __future__ import annotations

from collections.abc import Callable

from listinglake.fields import COUNT, DAY, FLAG, IDENTIFIER, MEASURE, MONEY, TEXT
from listinglake.functions.sql import let, matches

Parser = Callable[[str, str], str]

_DIGITS = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_NUMBER = rf"{_DECIMAL}(?:{_EXPONENT})?"
_SHORT_DECIMAL = r"-?[0-9]{1,20}+\.?[0-9]{0,20}+"
_INTEGER = rf"{_DIGITS}(?:\.0*)?"
_MAYBE_INTEGER = rf"{_DECIMAL}{_EXPONENT}|[+-]?\.0+"
_ZERO = rf"[+-]?[0.]++(?:{_EXPONENT})?"
_FLAG = r"(?i:true|false)"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = (
    r"T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
)
_ZERO_MONEY = f"CAST(0 AS {MONEY})"
_MICROS_PER_DAY = 86_400_000_000

# Bit flags for the candidate types in schema inference, in order of preference.
_TYPE_BITS = {IDENTIFIER: 1, MEASURE: 2, FLAG: 4}


def is_finite(number: str) -> str:
    """Check that a double is neither infinite nor NaN."""
    return f"(abs({number}) < double('Infinity'))"


def parse(text: str, spark_type: str, fused: bool = False) -> str:
    """Parse ``text`` as one of the field types, returning null if it is invalid.

    Uncommon formats are parsed in a lambda. This excludes the projection from whole-stage codegen,
    whose single method would be too large for the JVM to compile for a full record, so Spark
    generates many small methods instead. Set ``fused`` when a stage parses only a few values.
    """
    if spark_type == TEXT:
        return text
    fast_path, *fallback_clauses = _when_clauses(text, spark_type)
    if fallback_clauses and not fused:
        _, *lambda_clauses = _when_clauses("odd", spark_type)
        fallback_clauses = [
            "ELSE",
            let("odd", text, f"CASE {' '.join(lambda_clauses)} END"),
        ]
    return f"CASE WHEN {text} IS NULL OR {text} = '' THEN NULL {fast_path} {' '.join(fallback_clauses)} END"


def cast_back(text: str, spark_type: str) -> str:
    """Like ``parse``, but preserve NaN and infinity in text serialized from typed values."""
    if spark_type == MEASURE:
        return f"if({text} = '', NULL, try_cast({text} AS {spark_type}))"
    return parse(text, spark_type)


def _when_clauses(text: str, spark_type: str) -> list[str]:
    casts = _casts_by_pattern(text, spark_type).items()
    return [f"WHEN {matches(text, pattern)} THEN {value}" for pattern, value in casts]


def _casts_by_pattern(text: str, spark_type: str) -> dict[str, str]:
    """Map each regex accepted for a type to its cast expression, most common first."""
    cast = f"try_cast({text} AS {spark_type})"
    magnitude = f"abs(try_cast({text} AS double))"
    if spark_type == FLAG:
        return {_FLAG: f"octet_length({text}) = octet_length('true')"}
    if spark_type == MONEY:
        # Check the magnitude first so that the decimal cast never expands an extreme exponent.
        rounded = f"CASE WHEN {magnitude} < 1e-3 THEN {_ZERO_MONEY} WHEN {magnitude} < 1e13 THEN {cast} END"
        return {_SHORT_DECIMAL: cast, _NUMBER: rounded}
    if spark_type == MEASURE:
        return {_SHORT_DECIMAL: cast, _NUMBER: f"if({is_finite(cast)}, {cast}, NULL)"}
    if spark_type == DAY:
        with_seconds = f"regexp_replace({text}, '(T..:..)(?!:)', '$1:00')"
        return {
            _DAY: cast,
            _DAY + _TIME: utc_day(f"try_cast({with_seconds} AS timestamp_ltz)"),
        }
    if spark_type in (COUNT, IDENTIFIER):
        exact_cast = f"try_cast(try_cast({text} AS decimal(38,0)) AS {spark_type})"
        return {
            _INTEGER: f"try_cast(substring_index({text}, '.', 1) AS {spark_type})",
            _MAYBE_INTEGER: f"""CASE WHEN {matches(text, _ZERO)} THEN 0
                WHEN {magnitude} < 1e19 AND {_is_integer(text)} THEN {exact_cast} END""",
        }
    raise ValueError(f"No field has the type {spark_type}")


def _is_integer(number: str) -> str:
    """Check that a numeric string has no fractional part once its exponent is applied."""
    digits = f"regexp_replace({number}, '[.]|[eE].*', '')"
    trailing_zeros = f"length({digits}) - length(trim(TRAILING '0' FROM {digits}))"
    scale = f"length(regexp_extract({number}, '[.]([0-9]*)'))"
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.*)') AS double), 0)"
    return f"({exponent} + {trailing_zeros} >= {scale})"


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_micros({timestamp}) / {_MICROS_PER_DAY}BD)))"


def format_boolean(text: str) -> str:
    """Capitalize ``true`` and ``false`` to match the export format; other text is unchanged."""
    return (
        f"CASE {text} WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE {text} END"
    )


def format_number(text: str) -> str:
    """Expand JVM scientific notation (``1.25E7`` to ``12500000.0``); other text is unchanged."""
    is_scientific = matches("number", r"-?[0-9]\.[0-9]{1,17}E(?:[7-9]|1[0-5])")
    fixed_point = (
        "regexp_replace(string(try_cast(number AS decimal(38,10))), '(?<![.])0+$', '')"
    )
    formatted = let("number", text, f"if({is_scientific}, {fixed_point}, number)")
    return f"if(contains({text}, 'E'), {formatted}, {text})"


def possible_types(text: str) -> str:
    """Return a bitmask of candidate types for ``text``; aggregate a column with ``bit_and``."""
    # Each cheap first check lets most cells skip the regex; numeric strings sort before ':'.
    is_number = f"{text} < ':' AND {matches(text, _NUMBER)}"
    is_digits = f"NOT contains({text}, '.') AND {matches(text, _DIGITS)}"
    is_bigint = f"{is_digits} AND try_cast({text} AS bigint) IS NOT NULL"
    is_boolean = f"octet_length({text}) <= 5 AND {matches(text, _FLAG)}"
    return f"""CASE
        WHEN {is_number} THEN {_TYPE_BITS[MEASURE]} + if({is_bigint}, {_TYPE_BITS[IDENTIFIER]}, 0)
        WHEN {is_boolean} THEN {_TYPE_BITS[FLAG]}
        WHEN {text} IS NOT NULL THEN 0 END"""


def lossless_types(text: str) -> str:
    """Like ``possible_types``, but drop double on overflow, underflow or integer precision loss."""
    magnitude = f"abs(try_cast({text} AS double))"
    is_lossy = f"""NOT {is_finite(magnitude)} OR ({magnitude} = 0 AND NOT {matches(text, _ZERO)})
        OR ({magnitude} >= {2**53} AND {matches(text, _DIGITS)})"""
    return f"({possible_types(text)} & if({is_lossy}, {~_TYPE_BITS[MEASURE]}, -1))"


def narrowest_type(type_mask: str) -> str:
    """Return the preferred type name from a ``possible_types`` bitmask, defaulting to string."""
    cases = " ".join(
        f"WHEN ({type_mask} & {bit}) > 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {cases} ELSE '{TEXT}' END"
