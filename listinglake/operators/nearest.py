"""Exact spatial k-nearest-neighbour search within a look-back window.

Joining all points in neighbouring grid cells would be quadratic in a dense city. Instead:

* Subjects are deduplicated by kind, location and day, and sales sharing those values are limited
  to the ones that could win a tie-break. The cost of one high-volume building is then bounded by
  the number of distinct days.
* Dense cells are recursively subdivided into smaller cubes. At each level a search prunes the
  cubes that cannot outrank the nearest cubes known to contain an eligible sale.
* Distances tie within a fraction of a metre and the lower id takes precedence, so a cube that
  small is split by id range instead.

Searches are only joined to sales in cubes with few rows, so the work per subject does not grow
with density.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.functions.places import EARTH_RADIUS_M, to_ecef_m, haversine_distance_m
from listinglake.operators.columns import union_by_name, with_expressions
from listinglake.operators.latest import top_n_per_key
from listinglake.runtime import checkpoint_frame, materialize

_QUERY_POINT_KEYS = ["lat", "lon", "day", "kind"]
# A search is a query point plus ``bound``, an upper bound in metres on its neighbours' distance.
_SEARCH_COLUMNS = [*_QUERY_POINT_KEYS, "x", "y", "z", "bound", "top", "period"]
# A cube is keyed by its id, its root cube (``top``), and the period and kind of its sales.
_CUBE_KEYS = ["cube", "top", "period", "kind"]
_PARENT_KEYS = ["parent", "top", "period", "kind"]
_AXES = "xyz"
_SPLITS_PER_AXIS = 4
# Below the root a search visits about this many times more cubes, so capacity shrinks to match.
_MORE_CUBES_BELOW = 8
_MIN_CUBE_SIZE_M = 0.25
# Distances are rounded to whole metres; the extra millimetre covers floating-point error.
_ROUNDING_TOLERANCE_M = 0.501


@dataclass(frozen=True)
class Neighbourhood:
    """Search criteria: the ``count`` nearest sales within ``radius_m``, 1 to ``days`` days prior."""

    count: int = 5
    radius_m: int = 2000
    days: int = 180
    sales_per_cube: int = 256

    def __post_init__(self) -> None:
        if self.radius_m < 5:
            raise ValueError("Cubes can be numbered only for a radius of at least 5 m")


def find_nearest_prior_sales(
    subjects: DataFrame, sales: DataFrame, config: Neighbourhood
) -> DataFrame:
    """Return the nearest sales per subject ``id``: ``rank``, ``sale_id``, ``distance_m``, ``price``.

    Both inputs need non-null ``id``, ``kind``, ``lat``, ``lon`` and ``day`` (a day number); sales
    also need a ``price``. A sale must have the same kind as the subject and a different id.
    Distances are rounded to whole metres, and ties are broken by the lower id.
    """
    # Fetch one extra neighbour, because a subject may match itself.
    k = config.count + 1
    candidate_sales = top_n_per_key(sales, _QUERY_POINT_KEYS, ["id"], k, "place").drop(
        "place"
    )
    pairs = _find_candidate_pairs(
        subjects.select(*_QUERY_POINT_KEYS).distinct(), candidate_sales, config, k
    )
    neighbours = (
        top_n_per_key(pairs, _QUERY_POINT_KEYS, ["distance_m", "sale_id"], k, "place")
        .groupBy(*_QUERY_POINT_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance_m, sale_id, price))) AS found"
            )
        )
    )
    exclude_self_expr = (
        f"slice(filter(found, sale -> sale.sale_id != id), 1, {config.count})"
    )
    return (
        subjects.join(materialize(neighbours), _QUERY_POINT_KEYS)
        .selectExpr("id", f"posexplode({exclude_self_expr}) AS (place, sale)")
        .selectExpr(
            "id", "place + 1 AS rank", "sale.sale_id", "sale.distance_m", "sale.price"
        )
    )


def _find_candidate_pairs(
    query_points: DataFrame, sales: DataFrame, config: Neighbourhood, k: int
) -> DataFrame:
    """Return (query point, sale) pairs that include each point's ``k`` nearest sales."""
    max_distance_m = config.radius_m + _ROUNDING_TOLERANCE_M
    side_m, capacity = 2 * max_distance_m, config.sales_per_cube
    searches = _init_searches(query_points, config.days, max_distance_m, side_m)
    root_id = _root_cube_id([f"floor({axis} / {side_m}D)" for axis in _AXES])
    sales = with_expressions(
        _explode_by_period(sales, config.days),
        dict.fromkeys(["top", "parent", "cube"], root_id),
    )
    pairs: list[DataFrame] = []
    while True:
        sales = checkpoint_frame(sales)
        cubes = materialize(_summarize_cubes(sales, capacity))
        candidates = _join_candidate_cubes(searches, cubes)
        if pairs:
            candidates = _prune_cubes(candidates, k)
        candidates = candidates.selectExpr(*_SEARCH_COLUMNS, "cube", "crowded")
        dense_cubes = cubes.where("crowded").selectExpr(
            *_CUBE_KEYS, "min_id", "max_id", "is_tiny"
        )
        if dense_cubes.isEmpty():
            return union_by_name(
                [*pairs, _join_candidate_sales(candidates, sales, config)]
            )
        candidates = checkpoint_frame(candidates)
        sparse_sales = sales.join(dense_cubes, _CUBE_KEYS, "left_anti")
        pairs.append(
            _join_candidate_sales(candidates.where("NOT crowded"), sparse_sales, config)
        )
        side_m, capacity = side_m / _SPLITS_PER_AXIS, max(
            config.sales_per_cube // _MORE_CUBES_BELOW, 1
        )
        searches = candidates.where("crowded").selectExpr(
            *_SEARCH_COLUMNS, "cube AS parent"
        )
        sales = with_expressions(
            sales.join(dense_cubes, _CUBE_KEYS),
            {"parent": "cube", "cube": _child_cube_id(side_m)},
        ).select(*sales.columns)


def _root_cube_id(indexes: list[str]) -> str:
    """Build the SQL for a root cube id, packing each axis index into 21 bits."""
    return " + ".join(
        f"shiftleft({index}, {21 * n})" for n, index in enumerate(indexes)
    )


def _child_cube_id(side_m: float) -> str:
    """Build the SQL for a sale's child cube id: the parent's ``min_id`` and a six-bit index."""
    spatial_index = " | ".join(
        f"shiftleft(pmod(floor({axis} / {side_m}D), {_SPLITS_PER_AXIS}), {2 * n})"
        for n, axis in enumerate(_AXES)
    )
    min_id = "CAST(min_id AS decimal(20,0))"
    id_range_index = (
        f"(id - {min_id}) * {_SPLITS_PER_AXIS**2} DIV (max_id - {min_id} + 1)"
    )
    return f"shiftleft(min_id, 6) | if(is_tiny, {id_range_index}, {spatial_index})"


def _init_searches(
    query_points: DataFrame, days: int, max_distance_m: float, side_m: float
) -> DataFrame:
    """Return one row per query point and root cube in range (at most eight per point)."""
    searches = with_expressions(
        query_points,
        {
            **to_ecef_m("lat", "lon"),
            "period": f"floor(day / {days})",
            "bound": f"{max_distance_m}D",
        },
    )
    for axis in _AXES:
        indexes = f"sequence(floor(({axis} - bound) / {side_m}D), floor(({axis} + bound) / {side_m}D))"
        searches = searches.selectExpr("*", f"explode({indexes}) AS index_{axis}")
    root_id = _root_cube_id([f"index_{axis}" for axis in _AXES])
    return searches.selectExpr("*", f"{root_id} AS top").selectExpr(
        *_SEARCH_COLUMNS, "top AS parent"
    )


def _explode_by_period(sales: DataFrame, days: int) -> DataFrame:
    """Explode each sale into the one or two periods of length ``days`` in which it is eligible.

    It is eligible either from ``usable_from`` to the period's end, or from the period's start to
    ``usable_until``.
    """
    first_period = f"floor((day + 1) / {days})"
    periods = (
        f"explode(sequence({first_period}, floor((day + {days}) / {days}))) AS period"
    )
    return with_expressions(
        with_expressions(sales, to_ecef_m("lat", "lon")).selectExpr("*", periods),
        {
            "usable_from": f"if(period = {first_period}, day + 1, NULL)",
            "usable_until": f"if(period > {first_period}, day + {days}, NULL)",
        },
    )


def _summarize_cubes(sales: DataFrame, capacity: int) -> DataFrame:
    """Compute each cube's bounding box, the days it has an eligible sale, and its split flags."""
    extent = f"greatest({', '.join(f'max_{axis} - min_{axis}' for axis in _AXES)})"
    bounds = [
        f"{agg}({name}) AS {agg}_{name}"
        for name in (*_AXES, "id")
        for agg in ("min", "max")
    ]
    return (
        sales.groupBy(*_CUBE_KEYS, "parent")
        .agg(
            F.expr(f"count(*) > {capacity} AS crowded"),
            F.expr("min(usable_from) AS usable_from"),
            F.expr("max(usable_until) AS usable_until"),
            *map(F.expr, bounds),
        )
        .selectExpr("*", f"{extent} <= {_MIN_CUBE_SIZE_M} AS is_tiny")
    )


def _euclidean_norm_expr(component_template: str) -> str:
    terms = (component_template.format(axis=axis) for axis in _AXES)
    return f"sqrt({' + '.join(f'({term}) * ({term})' for term in terms)})"


def _join_candidate_cubes(searches: DataFrame, cubes: DataFrame) -> DataFrame:
    """Join each search to the cubes within its distance bound that contain an eligible sale."""
    min_distance = _euclidean_norm_expr(
        "greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)"
    )
    return (
        searches.join(cubes, _PARENT_KEYS)
        .withColumn("nearest", F.expr(min_distance))
        .where("(day >= usable_from OR day <= usable_until) AND nearest <= bound")
    )


def _prune_cubes(candidates: DataFrame, k: int) -> DataFrame:
    """Drop cubes whose (distance, id) lower bound exceeds the ``k``-th smallest upper bound."""
    chord = _euclidean_norm_expr("greatest({axis} - min_{axis}, max_{axis} - {axis})")
    max_distance = (
        f"{2 * EARTH_RADIUS_M} * asin(least({chord} / {2 * EARTH_RADIUS_M}, 1D))"
    )
    kth_upper_bound = f"""nth_value(struct(worst_m AS metres, max_id AS id), {k}) OVER (
        PARTITION BY {", ".join(_QUERY_POINT_KEYS)} ORDER BY worst_m, max_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    lower_bound = (
        f"struct(ceil(nearest - {_ROUNDING_TOLERANCE_M}D) AS metres, min_id AS id)"
    )
    return (
        candidates.selectExpr(
            "*", f"floor({max_distance} + {_ROUNDING_TOLERANCE_M}D) AS worst_m"
        )
        .selectExpr("*", f"{kth_upper_bound} AS to_beat")
        .where(f"to_beat IS NULL OR {lower_bound} <= to_beat")
        .withColumn(
            "bound", F.expr(f"least(bound, to_beat.metres + {_ROUNDING_TOLERANCE_M}D)")
        )
    )


def _join_candidate_sales(
    candidates: DataFrame, sales: DataFrame, config: Neighbourhood
) -> DataFrame:
    prefixed_sales = sales.selectExpr(
        *_CUBE_KEYS,
        "price",
        *(f"{name} AS sale_{name}" for name in ("id", "lat", "lon", "day", *_AXES)),
    )
    distance = haversine_distance_m("lat", "lon", "sale_lat", "sale_lon")
    return (
        candidates.join(prefixed_sales, _CUBE_KEYS)
        .where(f"day - sale_day >= 1 AND day - sale_day <= {config.days}")
        .where(f"{_euclidean_norm_expr('{axis} - sale_{axis}')} <= bound")
        .selectExpr(
            *_QUERY_POINT_KEYS,
            "sale_id",
            "price",
            f"int(floor({distance} + 0.5D)) AS distance_m",
        )
        .where(f"distance_m <= {config.radius_m}")
    )
