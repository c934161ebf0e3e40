"""Feed data quality reports: pagination failures, missing fields, duplicates and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.datasets import LISTINGS, SOLD
from listinglake.functions.json_pages import ANY_FIELDS, parse_page
from listinglake.functions.sql import literal, literals
from listinglake.operators.columns import cast_field_types
from listinglake.operators.latest import top_n_per_key
from listinglake.sources.feed_log import PULL_ORDER, FeedLog


def classify_pages(feed: FeedLog) -> DataFrame:
    """Return each response's role ('superseded', 'bad', 'chain' or 'unreached') and page number."""
    chains = feed.chains()
    return (
        chains.links.select("page_id", "pull_id", "good")
        .join(
            chains.tries.selectExpr("page_id", "true AS is_last_try"), "page_id", "left"
        )
        .join(chains.pages.select("page_id", "page_no"), "page_id", "left")
        .selectExpr(
            "page_id",
            "pull_id",
            """CASE WHEN is_last_try IS NULL THEN 'superseded'
                    WHEN NOT good THEN 'bad'
                    WHEN page_no IS NOT NULL THEN 'chain'
                    ELSE 'unreached' END AS page_role""",
            "page_no",
        )
    )


def audit_pulls(feed: FeedLog) -> DataFrame:
    """Return each pull's outcome, stop URL, and counts of pages, records and invalid responses."""
    chains = feed.chains()
    failure_counts = chains.links.where("NOT good").groupBy("pull_id").count()
    return (
        chains.outcomes()
        .join(failure_counts, "pull_id", "left")
        .selectExpr(
            "pull_id",
            "outcome",
            "stop_url",
            "pages_read",
            "records_read",
            "coalesce(count, 0) AS bad_replies",
        )
    )


def missing_field_counts(feed: FeedLog) -> DataFrame:
    """Count absent, null, empty and populated values per field, and flag the exported fields."""
    # If a record has duplicate field names, keep the last value.
    deduplicated_entries = """if(size(array_distinct(map_keys(record))) = size(record), map_entries(record),
        filter(map_entries(record), (entry, place) ->
            NOT array_contains(slice(map_keys(record), place + 2, size(record)), entry.key)))"""
    conditions = {
        "records_opened": "coalesce(place, 0) = 0",
        "null_count": "entry.value IS NULL",
        "empty_count": "entry.value = ''",
        "filled_count": "entry.value != ''",
    }
    # Pre-aggregate by pull to keep the response bodies out of the join.
    counts = (
        feed.replies.where("http_status = 200")
        .selectExpr(
            "pull_id",
            f"explode({parse_page('response_body', ANY_FIELDS)}.records) AS record",
        )
        .selectExpr("pull_id", f"{deduplicated_entries} AS entries")
        .selectExpr("pull_id", "posexplode_outer(entries) AS (place, entry)")
        .groupBy("pull_id", F.expr("entry.key AS field_name"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .join(feed.pulls.select("pull_id", "dataset"), "pull_id")
        .groupBy("dataset", "field_name")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in conditions))
    )
    return counts.selectExpr(
        "dataset",
        "field_name",
        """sum(records_opened) OVER (PARTITION BY dataset)
            - null_count - empty_count - filled_count AS absent_count""",
        "null_count",
        "empty_count",
        "filled_count",
        f"""if(dataset = {literal(SOLD.name)}, field_name IN ({literals(SOLD.fields)}),
            field_name IN ({literals(LISTINGS.fields)})) AS exported""",
    ).where("field_name IS NOT NULL")


def paging_repeats(feed: FeedLog) -> DataFrame:
    """Return listings duplicated within a pull, with their number of distinct versions."""
    version_cols = ["MlsStatus", "ListPrice", "ClosePrice"]
    return (
        cast_field_types(feed.chains().records(["ListingKey", *version_cols]))
        .where("ListingKey IS NOT NULL")
        .groupBy("pull_id", "ListingKey")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("min(page_no) AS first_page_no"),
            F.expr("max(page_no) AS last_page_no"),
            F.expr(f"count(DISTINCT struct({', '.join(version_cols)})) AS versions"),
        )
        .where("deliveries > 1")
    )


def diff_reruns(feed: FeedLog) -> DataFrame:
    """Return listings added, removed or changed between each slice's last two complete pulls."""
    chains = feed.chains()
    complete_pulls = chains.ends().where("stop_url IS NULL")
    last_two_pulls = (
        top_n_per_key(
            complete_pulls,
            ["slice_id"],
            [f"{name} DESC" for name in PULL_ORDER],
            2,
            "age",
        )
        .selectExpr(
            "pull_id",
            "slice_id",
            "age",
            "max(age) OVER (PARTITION BY slice_id) AS pulls",
        )
        .where("pulls = 2")
    )
    records = chains.records(
        ["ListingKey", "MlsStatus", "CloseDate", "ClosePrice"], last_two_pulls
    )
    last_state = (
        "max_by(struct(MlsStatus, CloseDate, ClosePrice), struct(page_no, record_no))"
    )
    return (
        cast_field_types(records)
        .where("ListingKey IS NOT NULL")
        .groupBy("slice_id", "ListingKey")
        .agg(
            F.expr(f"{last_state} FILTER (WHERE age = 2) AS old"),
            F.expr(f"{last_state} FILTER (WHERE age = 1) AS new"),
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "slice_id",
            "ListingKey",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS difference""",
            "old.MlsStatus AS old_status",
            "new.MlsStatus AS new_status",
            "old.CloseDate AS old_close_date",
            "new.CloseDate AS new_close_date",
            "old.ClosePrice AS old_close_price",
            "new.ClosePrice AS new_close_price",
        )
    )
