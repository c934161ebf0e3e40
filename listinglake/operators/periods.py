"""Collapse timestamped observations into periods of unchanged state (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.runtime import materialize

_MINUTE = "(unix_date(date(seen_at)) * 24L + hour(seen_at)) * 60 + minute(seen_at)"
_WITHIN_MINUTE_WINDOW = "PARTITION BY key, minute ORDER BY seen_at"
_ACROSS_MINUTES_WINDOW = "PARTITION BY key ORDER BY minute"


def build_state_periods(observations: DataFrame) -> DataFrame:
    """Return one row per run of consecutive equal ``state`` per ``key``, ordered by ``seen_at``.

    ``seen_at`` must be a timestamp without time zone that is unique within a key, and ``state`` a
    non-null struct. The result has ``key``, ``period_no``, ``state``, ``valid_from``, ``valid_to``
    (null for the last period) and the number of ``observations``.

    To avoid sorting a skewed key in one task, runs are detected per key and minute. One summary
    row per minute then propagates offsets and run ends across minute boundaries. Both steps are
    bounded in size: the first by the distinct timestamps in a minute, the second by the number of
    minutes in the time range.
    """
    runs = materialize(
        observations.selectExpr("*", f"{_MINUTE} AS minute")
        .selectExpr(
            "*",
            f"row_number() OVER ({_WITHIN_MINUTE_WINDOW}) AS place",
            f"state <=> lag(state) OVER ({_WITHIN_MINUTE_WINDOW}) AS repeats",
            "count(*) OVER (PARTITION BY key, minute) AS size",
        )
        .where("NOT repeats")
        .selectExpr(
            "*",
            f"row_number() OVER ({_WITHIN_MINUTE_WINDOW}) AS run_no",
            f"lead(struct(seen_at, place)) OVER ({_WITHIN_MINUTE_WINDOW}) AS next_run",
        )
    )
    end_position = (
        "coalesce(seen_before + next_run.place, later_start.place, seen_in_all + 1)"
    )
    return (
        runs.join(_get_minute_boundaries(runs), ["key", "minute"])
        .where("run_no > carried_over")
        .selectExpr(
            "key",
            "int(periods_before + run_no - carried_over) AS period_no",
            "state",
            "seen_at AS valid_from",
            "coalesce(next_run.seen_at, later_start.seen_at) AS valid_to",
            f"{end_position} - (seen_before + place) AS observations",
        )
    )


def _get_minute_boundaries(runs: DataFrame) -> DataFrame:
    """Return cumulative offsets per key and minute, and the first period start after that minute."""
    first_start = "if(carried_over = 1, first_run.next_run, first_run.start)"
    return (
        runs.groupBy("key", "minute")
        .agg(
            F.expr(
                "min_by(struct(state, struct(seen_at, place) AS start, next_run), run_no)"
                " AS first_run"
            ),
            F.expr("max_by(state, run_no) AS last_state"),
            F.expr("max(run_no) AS runs"),
            F.expr("max(size) AS size"),
        )
        .selectExpr(
            "*",
            f"int(first_run.state <=> lag(last_state) OVER ({_ACROSS_MINUTES_WINDOW})) AS carried_over",
            f"sum(size) OVER ({_ACROSS_MINUTES_WINDOW}) - size AS seen_before",
            "sum(size) OVER (PARTITION BY key) AS seen_in_all",
        )
        .selectExpr("*", "runs - carried_over AS periods", f"{first_start} AS start")
        .selectExpr(
            "key",
            "minute",
            "carried_over",
            "seen_before",
            "seen_in_all",
            f"sum(periods) OVER ({_ACROSS_MINUTES_WINDOW}) - periods AS periods_before",
            f"""last(if(periods > 0,
                    named_struct('seen_at', start.seen_at, 'place', seen_before + start.place),
                    NULL), true)
                OVER ({_ACROSS_MINUTES_WINDOW} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS later_start""",
        )
    )
