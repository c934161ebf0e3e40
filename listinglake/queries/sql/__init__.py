"""DuckDB reference SQL for each query, run against views named after the tables.

The statements are not optimised for scale and share no logic with the Spark code, so they serve as
an independent check. ``${name}`` expands to the common table expressions in ``shared/name.sql``, or
to one of the field lists below.
"""

from __future__ import annotations

import re
from importlib.resources import files

from listinglake.fields import FIELD_TYPES, LISTING_FIELDS, MEASURE, SOLD_FIELDS, TEXT


def load_statements() -> dict[str, str]:
    """Load all available reference SQL statements, keyed by query name."""
    paths = sorted(files(__package__).iterdir(), key=lambda path: path.name)
    return {
        path.name.removesuffix(".sql"): _expand_template(
            path.read_text(encoding="utf-8")
        )
        for path in paths
        if path.name.endswith(".sql")
    }


def _expand_template(template: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: _load_fragment(match[1]), template)


def _load_fragment(name: str) -> str:
    if name in _FIELD_LISTS:
        return ", ".join(_FIELD_LISTS[name])
    return _expand_template(
        (files(__package__) / "shared" / f"{name}.sql").read_text(encoding="utf-8")
    )


def _null_if_empty(name: str) -> str:
    return f"nullif({name}, '')" if FIELD_TYPES[name] == TEXT else name


def _csv_round_trip_expr(name: str) -> str:
    is_measure = FIELD_TYPES[name] == MEASURE
    return f"if(isfinite({name}), {name}, NULL)" if is_measure else _null_if_empty(name)


_FIELD_LISTS = {
    "sold_fields": SOLD_FIELDS,
    "listing_fields": LISTING_FIELDS,
    "field_rows": [
        f"({position}, '{name}', '{data_type}', {name in LISTING_FIELDS})"
        for position, (name, data_type) in enumerate(FIELD_TYPES.items(), 1)
    ],
    "filled_fields": [f"{_null_if_empty(name)} AS {name}" for name in SOLD_FIELDS],
    "read_back_fields": [
        f"{_csv_round_trip_expr(name)} AS {name}" for name in SOLD_FIELDS
    ],
    "typed_fields": [
        f"texts['{name}']::{data_type} AS {name}"
        for name, data_type in FIELD_TYPES.items()
    ],
    "sold_texts": [f"{name}::text" for name in SOLD_FIELDS],
    "listing_texts": [f"{name}::text" for name in LISTING_FIELDS],
}
