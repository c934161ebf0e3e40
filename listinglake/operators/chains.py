"""Assign page numbers by traversing pagination links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.runtime import broadcast_if_small, checkpoint_frame, materialize

MAX_PAGES_PER_GROUP = 1_000
_BLOCK_BITS = 20


def assign_page_numbers(
    pages: DataFrame, page_counts: DataFrame, group_limit: int = MAX_PAGES_PER_GROUP
) -> DataFrame:
    """Return the pages reachable from each pull's first page, with a 1-based ``page_no``.

    ``pages`` has one row per ``pull_id`` and ``request_url``, with a unique ``page_id``, the
    ``next_url`` and ``is_first``. ``page_counts`` has an upper bound (``count``) on pages per pull.
    Pulls within ``group_limit`` are each traversed as a single array. Larger pulls use distributed
    pointer doubling, which takes O(log n) joins in the worst case.
    """
    large_pulls = page_counts.where(f"count > {group_limit}").select("pull_id")
    if large_pulls.isEmpty():
        return _traverse_in_groups(pages).drop("is_first")
    large_pulls = materialize(large_pulls)
    large_pulls = broadcast_if_small(large_pulls, large_pulls.count())
    small_pull_df = _traverse_in_groups(pages.join(large_pulls, "pull_id", "left_anti"))
    large_pull_df = _traverse_by_pointer_doubling(
        pages.join(large_pulls, "pull_id", "left_semi")
    )
    return small_pull_df.unionByName(large_pull_df).drop("is_first")


def _traverse_in_groups(pages: DataFrame) -> DataFrame:
    # Array indices are 1-based; 0 means the page was not found.
    next_index = "element_at(successors, element_at(path, -1))"
    path = f"""aggregate(successors, array(start), (path, step) -> if(
        {next_index} = 0 OR array_contains(path, {next_index}), path,
        concat(path, array({next_index}))))"""
    return (
        pages.groupBy("pull_id")
        .agg(F.expr(f"collect_list(struct({', '.join(pages.columns)})) AS pages"))
        .selectExpr("pages", "explode(array(pages.request_url)) AS urls")
        .selectExpr(
            "pages",
            "int(array_position(pages.is_first, true)) AS start",
            """transform(pages.next_url, url -> int(coalesce(array_position(urls, url), 0)))
                AS successors""",
        )
        .where("start > 0")
        .selectExpr(
            f"posexplode(transform({path}, at -> element_at(pages, at))) AS (place, page)"
        )
        .selectExpr("page.*", "place + 1 AS page_no")
    )


def _traverse_by_pointer_doubling(pages: DataFrame) -> DataFrame:
    """Number pages by doubling the span of each segment's ``ahead`` pointer on every iteration."""
    segmented = checkpoint_frame(_with_segments(pages))
    segments = segmented.groupBy("pull_id", "stretch").agg(
        F.expr("max_by(next_url, page_id) AS next_url"),
        F.expr("count(*) AS distance"),
        F.expr("bool_or(is_first) AS is_new"),
    )
    segment_heads = segmented.where("offset = 0").selectExpr(
        "pull_id", "request_url AS next_url", "stretch AS ahead"
    )
    state = materialize(
        segments.join(segment_heads, ["pull_id", "next_url"], "left").selectExpr(
            "stretch",
            "ahead",
            "distance",
            "if(is_new, 1L, NULL) AS starts_at",
            "is_new",
        )
    )
    should_continue = "bool_or(is_new) AND bool_or(starts_at = 1 AND ahead IS NOT NULL)"
    while state.selectExpr(should_continue).first()[0]:
        state = materialize(_double_pointers(state))
    return segmented.join(state.where("starts_at IS NOT NULL"), "stretch").selectExpr(
        *pages.columns, "int(starts_at + offset) AS page_no"
    )


def _with_segments(pages: DataFrame) -> DataFrame:
    """Add each page's segment ID (``stretch``) and its ``offset`` within the segment.

    A segment is a run of consecutively fetched pages (the common case) that outside links enter
    only at its head. It stays within one block of page IDs, which bounds the window partition size.
    """
    merge_points = (
        pages.groupBy("pull_id", F.expr("next_url AS request_url"))
        .agg(F.expr("count(*) AS links_in"))
        .where("links_in > 1")
    )
    partition_clause = f"PARTITION BY pull_id, shiftright(page_id, {_BLOCK_BITS})"
    continues_segment = f"""links_in IS NULL AND NOT is_first
        AND request_url <=> lag(next_url) OVER ({partition_clause} ORDER BY page_id)"""
    return (
        pages.join(merge_points, ["pull_id", "request_url"], "left")
        .selectExpr("*", f"if({continues_segment}, NULL, page_id) AS head")
        .selectExpr(
            *pages.columns,
            f"max(head) OVER ({partition_clause} ORDER BY page_id) AS stretch",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY stretch ORDER BY page_id) - 1 AS offset",
        )
    )


def _double_pointers(state: DataFrame) -> DataFrame:
    reached = (
        state.where("starts_at IS NOT NULL AND ahead IS NOT NULL")
        .groupBy(F.expr("ahead AS stretch"))
        .agg(F.expr("min(starts_at + distance) AS reached_at"))
    )
    # A segment with no successor joins to itself to avoid partition skew on null join keys.
    return (
        state.selectExpr(
            "stretch", "starts_at", "distance", "coalesce(ahead, stretch) AS via"
        )
        .join(state.selectExpr("stretch AS via", "ahead", "distance AS further"), "via")
        .join(reached, "stretch", "left")
        .selectExpr(
            "stretch",
            "ahead",
            "distance + further AS distance",
            "coalesce(starts_at, reached_at) AS starts_at",
            "starts_at IS NULL AND reached_at IS NOT NULL AS is_new",
        )
    )
