"""Column operators for projection, null handling, duplicate names and type casting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from listinglake.fields import (
    FIELD_TYPES,
    LISTING_FIELDS,
    LISTING_HEADER,
    SOLD_FIELDS,
    TEXT,
)
from listinglake.functions.csv_text import NULL_MARKERS, null_if_marker
from listinglake.functions.sql import quote_column, literal
from listinglake.functions.values import Parser, lossless_types, narrowest_type, parse
from listinglake.headers import unique_names


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns from SQL expression strings, like ``withColumns``."""
    selected = {name: quote_column(name) for name in df.columns}
    selected.update(
        {name: f"{sql} AS {quote_column(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*selected.values())


def with_computed_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    Catalyst inlines a projected expression into every filter that references it, but does not
    inline the output of a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def fill_missing_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add missing ``fields`` as null columns and convert empty strings to null in existing ones."""
    types = dict(df.dtypes)
    expressions = {}
    for name in fields:
        if name not in types:
            expressions[name] = f"CAST(NULL AS {FIELD_TYPES.get(name, TEXT)})"
        elif types[name] == TEXT:
            expressions[name] = (
                f"if({quote_column(name)} = '', NULL, {quote_column(name)})"
            )
    return with_expressions(df, expressions)


def project_listings(df: DataFrame, repeat_columns: bool = False) -> DataFrame:
    """Select the 70 listing fields, or the 81-column file layout if ``repeat_columns`` is set."""
    layout = LISTING_HEADER if repeat_columns else LISTING_FIELDS
    return fill_missing_fields(df, LISTING_FIELDS).selectExpr(*layout)


def project_sold(df: DataFrame) -> DataFrame:
    """Select the 79 sold fields, dropping any other column, such as an agent's email address."""
    return fill_missing_fields(df, SOLD_FIELDS).selectExpr(*SOLD_FIELDS)


def normalize_nulls(df: DataFrame, markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Convert null markers such as ``N/A`` to null in every string column."""
    return with_expressions(
        df,
        {
            name: null_if_marker(quote_column(name), markers)
            for name in _text_columns(df)
        },
    )


def resolve_repeated_columns(df: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Keep the first column of each name; ``keep_repeats`` retains duplicates as X.1, X.2."""
    names = unique_names(df.columns)
    renamed = df.toDF(*names)
    return renamed if keep_repeats else renamed.drop(*(set(names) - set(df.columns)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name in first-seen column order, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_parsed_columns(
    df: DataFrame,
    expressions: Mapping[str, str],
    types: Mapping[str, str] = FIELD_TYPES,
    parser: Parser = parse,
) -> DataFrame:
    """Add or replace columns parsed from SQL ``expressions``; unparseable values become null."""
    return with_expressions(
        df, {name: parser(expressions[name], types[name]) for name in expressions}
    )


def cast_field_types(df: DataFrame) -> DataFrame:
    """Cast string property fields to their declared types; unparseable values become null."""
    return with_parsed_columns(
        df, {name: name for name in _text_columns(df) if name in FIELD_TYPES}
    )


def infer_types(df: DataFrame, declared: Mapping[str, str] = FIELD_TYPES) -> DataFrame:
    """Infer each string column's type in one pass over all rows, then cast it losslessly.

    A ``declared`` column gets its declared type if every value parses. Other columns get the first
    of bigint, double and boolean that holds all their values. Failing that, they remain strings.
    """
    names = [name for name in _text_columns(df) if declared.get(name) != TEXT]
    if not names:
        return df
    type_exprs = []
    for name in names:
        column = quote_column(name)
        if name in declared:
            all_valid = f"count({column}) = count({parse(column, declared[name])})"
            type_exprs.append(
                f"if({all_valid}, {literal(declared[name])}, '{TEXT}') AS {column}"
            )
        else:
            type_exprs.append(
                f"{narrowest_type(f'bit_and({lossless_types(column)})')} AS {column}"
            )
    types = df.selectExpr(*type_exprs).first().asDict()
    return with_parsed_columns(df, {name: quote_column(name) for name in names}, types)


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, spark_type in df.dtypes if spark_type == TEXT]
