"""SQL expressions to split CSV records into cells and serialize cells or columns as records.

Spark's CSV reader needs one schema per scan and hides short rows and malformed quoting. These
expressions expose each record's cells as an array instead, so a single scan can read files with
different headers and account for every line.

A record is first *packed*: redundant quotes are dropped, remaining quotes are escaped as ``"q``,
and quoted commas as ``"c``. It can then be split on every comma. The packed form is canonical, so
cells can be compared and reordered directly, and only those that a job uses are unpacked.
"""

from __future__ import annotations

from collections.abc import Sequence

from listinglake.functions.sql import let, literal, literals, matches

LINE_END = "\r\n"

# Cell values treated as null when monthly files are combined (the pandas defaults).
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
ONLY_EMPTY = ("",)

# Regexes for the contents of a quoted cell and for a complete cell. A quote inside an unquoted
# cell, such as an inch mark, is treated as a literal character.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",][^,]*+|)'

_WRITER_OPTIONS = """map('escape', '"', 'emptyValue', '',
    'ignoreLeadingWhiteSpace', 'false', 'ignoreTrailingWhiteSpace', 'false')"""


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces and tabs."""
    return rf"(trim(LEADING ' \t' FROM {line}) = '')"


def pack(line: str) -> str:
    """Convert a record to packed form, or null if its quoting is malformed.

    Splitting on quotes yields alternating unquoted and quoted segments. An unquoted segment must
    either be empty, as within a doubled quote, or have a comma next to each adjacent quote. The few
    lines that fail this check fall back to cell-by-cell parsing.
    """
    is_delimited = """(place = 0 OR startswith(piece, ','))
        AND (place = size(pieces) - 1 OR endswith(piece, ','))"""
    needs_quotes = r"""contains(piece, ',') OR contains(piece, '\n') OR contains(piece, '\r')
        OR (place > 1 AND pieces[place - 1] = '')
        OR (place + 2 < size(pieces) AND pieces[place + 1] = '')"""
    packed = f"""array_join(transform(pieces, (piece, place) -> CASE
        WHEN place % 2 = 0 THEN if(piece = '' OR ({is_delimited}), piece, '"!')
        WHEN {needs_quotes} THEN concat('"q', replace(piece, ',', '"c'), '"q')
        ELSE piece END), '')"""
    validated = (
        """if(size(pieces) % 2 = 1 AND NOT contains(packed, '"!'), packed, NULL)"""
    )
    fast_path = let(
        "pieces", f"""split({line}, '"')""", let("packed", packed, validated)
    )
    return f"""if(contains({line}, '"'), coalesce({fast_path}, {_pack_line_by_cell(line)}), {line})"""


def _pack_line_by_cell(line: str) -> str:
    cells = f"regexp_extract_all(concat({line}, ','), {literal(f'({CELL_PATTERN}),')})"
    content = """if(startswith(cell, '"'),
        replace(substr(cell, 2, length(cell) - 2), '"', '"q'), replace(cell, '"', '"q"q'))"""
    packed = r"""if(inside RLIKE '[",\r\n]',
        concat('"q', replace(inside, ',', '"c'), '"q'), inside)"""
    joined = (
        f"array_join(transform({cells}, cell -> {let('inside', content, packed)}), ',')"
    )
    return (
        f"if({matches(line, f'{CELL_PATTERN}(?:,{CELL_PATTERN})*+')}, {joined}, NULL)"
    )


def unpack_cell(cell: str) -> str:
    """Decode a packed cell to its string value."""
    content = f"substr({cell}, 3, length({cell}) - 4)"
    unescaped = f"""replace(replace({content}, '"c', ','), '"q"q', '"')"""
    return f"""if(startswith({cell}, '"'), {unescaped}, {cell})"""


def is_null_marker(text: str, markers: Sequence[str] = NULL_MARKERS) -> str:
    """Check whether a string or packed cell exactly matches a null marker."""
    return f"({text} IN ({literals(markers)}))"


def null_if_marker(text: str, markers: Sequence[str] = NULL_MARKERS) -> str:
    """Replace a string or packed cell with null if it is a null marker."""
    return f"if({is_null_marker(text, markers)}, NULL, {text})"


def cell_value(cell: str, markers: Sequence[str] = NULL_MARKERS) -> str:
    """Decode a packed cell, mapping null markers to null."""
    return f"if({is_null_marker(cell, markers)}, NULL, {unpack_cell(cell)})"


def select_cells(cells: str, indices: str) -> str:
    """Select packed cells by zero-based ``indices``; null markers and missing cells become null."""
    return f"transform({indices}, place -> {null_if_marker(f'get({cells}, place)')})"


def join_cells(cells: str) -> str:
    """Serialize an array of packed cells as a CSV record, writing nulls as empty cells."""
    return f"""replace(replace(array_join({cells}, ',', ''), '"c', ','), '"q', '"')"""


def join_values(values: Sequence[str]) -> str:
    """Serialize scalar expressions as a CSV record; nulls and empty strings become empty cells."""
    if len(values) == 1:
        # Always quote a single-column record so that an empty value is not a blank line.
        return f"""concat('"', replace(coalesce(string({values[0]}), ''), '"', '""'), '"')"""
    cells = ", ".join(f"{value} AS cell{index}" for index, value in enumerate(values))
    return f"to_csv(struct({cells}), {_WRITER_OPTIONS})"
