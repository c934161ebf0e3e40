"""Row-level audits of monthly files: dropped rows, coverage gaps, misfiled rows and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.datasets import DATASETS, RESIDENTIAL
from listinglake.fields import (
    COUNT,
    FIELD_TYPES,
    IDENTIFIER,
    MEASURE,
    MONEY,
    SOLD_FIELDS,
)
from listinglake.functions.csv_text import is_null_marker, unpack_cell
from listinglake.functions.dates import month_label
from listinglake.functions.places import lower_ascii
from listinglake.functions.sql import literal, string_array
from listinglake.functions.values import parse
from listinglake.months import Month
from listinglake.operators.calendar import build_month_windows
from listinglake.operators.filters import dataset_date_expr, filter_property_type
from listinglake.operators.latest import (
    get_current_records,
    latest_per_key,
    top_n_per_key,
)
from listinglake.plans.stacking import ROW_DATE, ROW_PRICE, case_by_dataset
from listinglake.runtime import checkpoint_frame, create_small_frame
from listinglake.sources.file_set import FileSet

_DATE_FIELDS = [dataset.date_field for dataset in DATASETS]
_PRICE_FIELDS = [dataset.price_field for dataset in DATASETS]
_IS_MONTH_FILE = "file_month IS NOT NULL"


def property_type_breakdown(inputs: FileSet) -> DataFrame:
    """Count rows by PropertyType and classify each type as 'kept', 'dropped' or 'near_miss'.

    A near miss differs from the residential type only in case or surrounding spaces.
    """
    counts = inputs.rows(["PropertyType"]).groupBy("dataset", "PropertyType").count()
    return counts.selectExpr(
        "dataset",
        "PropertyType",
        "count AS row_count",
        "count / sum(count) OVER (PARTITION BY dataset) AS row_share",
        f"""CASE WHEN PropertyType = {literal(RESIDENTIAL)} THEN 'kept'
                 WHEN {lower_ascii("trim(PropertyType)")} = {literal(RESIDENTIAL.lower())}
                     THEN 'near_miss'
                 ELSE 'dropped' END AS verdict""",
    )


def misfiled_rows(inputs: FileSet) -> DataFrame:
    """Return rows that violate their monthly file's extract criteria, with the reason."""
    has_other_status = case_by_dataset(
        lambda d: (
            f"MlsStatus IS DISTINCT FROM {literal(d.status)}" if d.status else "false"
        )
    )
    reason_expr = f"""CASE WHEN row_date IS NULL THEN 'no_date'
                      WHEN {month_label("row_date")} != file_month THEN 'other_month'
                      WHEN {has_other_status} THEN 'not_closed' END"""
    return (
        inputs.where(_IS_MONTH_FILE)
        .rows(["ListingKey", "MlsStatus", *_DATE_FIELDS])
        .withColumn("row_date", F.expr(ROW_DATE))
        .selectExpr(
            "line_id", "file_name", "ListingKey", "row_date", f"{reason_expr} AS reason"
        )
        .where("reason IS NOT NULL")
    )


def month_coverage(inputs: FileSet, first_month: Month, last_month: Month) -> DataFrame:
    """Count residential rows, listings and files per month to detect gaps and duplicate loads."""
    join_keys = ["dataset", "month_label"]
    rows = filter_property_type(
        inputs.rows(["PropertyType", "ListingKey", *_DATE_FIELDS])
    )
    monthly_counts = rows.groupBy(
        "dataset", F.expr(f"{month_label(ROW_DATE)} AS month_label")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT ListingKey) AS listing_count"),
        F.expr("count(DISTINCT file_id) AS source_files"),
    )
    month_files = inputs.files.selectExpr(
        "dataset", "file_month AS month_label", "file_name"
    )
    datasets = string_array([dataset.name for dataset in DATASETS])
    return (
        build_month_windows(rows.sparkSession, first_month, last_month)
        .selectExpr(f"explode({datasets}) AS dataset", "month_label")
        .join(month_files, join_keys, "left")
        .selectExpr(*join_keys, "file_name IS NOT NULL AS has_month_file")
        .join(monthly_counts, join_keys, "left")
        .fillna(0)
    )


def reconcile_with_feed(inputs: FileSet, records: DataFrame) -> DataFrame:
    """Compare monthly files with the feed to find missing, extra or mispriced listings."""
    month_files = inputs.where(_IS_MONTH_FILE)
    join_keys = ["file_name", "ListingKey"]
    rows = month_files.rows(["ListingKey", *_PRICE_FIELDS]).where(
        "ListingKey IS NOT NULL"
    )
    stored_rows = latest_per_key(
        rows.selectExpr(*join_keys, "line_id", f"{ROW_PRICE} AS stored_price"),
        join_keys,
        ["line_id"],
    )
    current_records = get_current_records(
        records.select(
            "record_id", "ListingKey", "MlsStatus", *_DATE_FIELDS, *_PRICE_FIELDS
        )
    )
    dataset_structs = ", ".join(
        f"""struct({literal(dataset.name)} AS dataset, {dataset.price_field} AS feed_price,
            {month_label(dataset_date_expr(current_records, dataset))} AS file_month)"""
        for dataset in DATASETS
    )
    expected_rows = (
        current_records.selectExpr(
            "ListingKey", "record_id", f"inline(array({dataset_structs}))"
        )
        .join(month_files.files, ["dataset", "file_month"])
        .select(*join_keys, "record_id", "feed_price")
    )
    difference_expr = """CASE WHEN line_id IS NULL THEN 'missing'
                         WHEN record_id IS NULL THEN 'surplus'
                         WHEN stored_price IS DISTINCT FROM feed_price THEN 'price_changed' END"""
    return (
        stored_rows.join(expected_rows, join_keys, "full")
        .selectExpr(
            *join_keys, f"{difference_expr} AS difference", "stored_price", "feed_price"
        )
        .where("difference IS NOT NULL")
    )


def profile_columns(inputs: FileSet) -> DataFrame:
    """Compute null counts, exact distinct counts and numeric statistics for each history column.

    Cells are unpivoted to (field, value) rows and pre-aggregated before the shuffle. This takes a
    single pass, whereas a ``count(DISTINCT)`` per column would replicate every row 79 times.
    """
    value_counts = (
        _unpivot_fields(inputs).groupBy("dataset", "field", "label", "number").count()
    )
    has_value = "(label IS NOT NULL OR number IS NOT NULL)"
    profiles = value_counts.groupBy("dataset", "field").agg(
        F.expr(f"sum(if({has_value}, count, 0)) AS filled"),
        F.expr(f"count_if({has_value}) AS distinct_count"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
        F.expr(
            "sum(number * count) / sum(if(number IS NULL, NULL, count)) AS mean_value"
        ),
    )
    layouts = create_small_frame(
        value_counts.sparkSession,
        [
            (d.name, SOLD_FIELDS.index(name), name)
            for d in DATASETS
            for name in d.fields
        ],
        "dataset string, field int, column_name string",
    )
    # PropertyType is never null after filtering, so the highest non-null count is the row count.
    return (
        layouts.join(profiles, ["dataset", "field"], "left")
        .fillna(0, ["filled", "distinct_count"])
        .selectExpr("*", "max(filled) OVER (PARTITION BY dataset) AS kept_rows")
        .selectExpr(
            "dataset",
            "column_name",
            "kept_rows - filled AS null_count",
            "try_divide(kept_rows - filled, kept_rows) AS null_share",
            "distinct_count",
            "min_value",
            "max_value",
            "mean_value",
        )
    )


def _unpivot_fields(inputs: FileSet) -> DataFrame:
    """Unpivot residential rows into a ``field`` index and a parsed ``label`` or ``number``."""
    distinct_types = list(dict.fromkeys(FIELD_TYPES.values()))
    type_indices = ", ".join(
        str(distinct_types.index(FIELD_TYPES[name])) for name in SOLD_FIELDS
    )

    def build_cast_expr(source_types: list[str], target_type: str) -> str:
        parse_exprs = {
            distinct_types.index(dtype): parse("text", dtype, fused=True)
            for dtype in source_types
        }
        cases = (
            f"WHEN {index} THEN {target_type}({expr})"
            for index, expr in parse_exprs.items()
        )
        return f"CASE type {' '.join(cases)} END"

    numeric_types = [MONEY, MEASURE, COUNT]
    files = inputs.with_columns(
        fields=f"transform(columns, name -> array_position({string_array(SOLD_FIELDS)}, name))",
        type_place="int(array_position(columns, 'PropertyType')) - 1",
    )
    return (
        files.lines()
        .where(f"kind = 'row' AND get(cells, type_place) = {literal(RESIDENTIAL)}")
        .selectExpr("dataset", "fields", "posexplode(cells) AS (place, cell)")
        .where(f"fields[place] > 0 AND NOT {is_null_marker('cell')}")
        .selectExpr(
            "dataset",
            "int(fields[place]) - 1 AS field",
            f"{unpack_cell('cell')} AS text",
        )
        .selectExpr("*", f"array({type_indices})[field] AS type")
        .selectExpr(
            "dataset",
            "field",
            f"{build_cast_expr([t for t in distinct_types if t not in numeric_types], 'string')} AS label",
            f"{build_cast_expr([*numeric_types, IDENTIFIER], 'double')} AS number",
        )
    )


def review_sample(inputs: FileSet, sample_size: int, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of ``sample_size`` residential rows from each file."""
    rows = filter_property_type(inputs.rows(["PropertyType", "ListingKey"]))
    candidates = checkpoint_frame(rows.select("line_id", "file_name", "ListingKey"))
    hash_order = [f"xxhash64({seed}, file_name, line_id)", "line_id"]
    return (
        top_n_per_key(candidates, ["file_name"], hash_order, sample_size, "draw")
        .join(candidates.groupBy("file_name").count(), "file_name")
        .selectExpr("line_id", "file_name", "ListingKey", "count AS candidate_count")
    )
