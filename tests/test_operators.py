"""Check skew-resistant operators against brute force, with low limits to cover every code path."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from listinglake.operators.chains import assign_page_numbers
from listinglake.operators.components import connected_components
from listinglake.operators.nearest import Neighbourhood, find_nearest_prior_sales
from listinglake.operators.ordering import (
    RunningCount,
    with_running_counts,
    sort_into_range_partitions,
)
from listinglake.operators.periods import build_state_periods
from listinglake.operators.quantiles import exact_quantiles
from listinglake.runtime import create_small_frame


@pytest.mark.parametrize("group_limit", [1000, 4])
def test_page_numbers_match_sequential_link_traversal(spark, group_limit):
    rng = Random(2)
    pages = []
    expected = {}
    page_ids = itertools.count(0, 9001)
    for pull_id in range(60):
        size = rng.choice([1, 2, 4, 8, 16, 37])
        links = {
            n: n + 1 if rng.random() < 0.9 else rng.randrange(size) for n in range(size)
        }
        links[size - 1] = rng.choice([None, 0, size - 1, size // 2, 99])
        first = rng.choice([0, 0, size // 2, 99])
        for n in links if pull_id % 2 else rng.sample(sorted(links), size):
            next_url = None if links[n] is None else f"p{links[n]}"
            pages.append((pull_id, next(page_ids), f"p{n}", next_url, n == first))
        current, page_no = first, 1
        while current in links and (pull_id, f"p{current}") not in expected:
            expected[pull_id, f"p{current}"] = page_no
            current, page_no = links[current], page_no + 1
    schema = "pull_id bigint, page_id bigint, request_url string, next_url string, is_first boolean"
    df = create_small_frame(spark, pages, schema)
    actual = assign_page_numbers(
        df, df.groupBy("pull_id").count(), group_limit
    ).collect()
    assert len(actual) == len(expected)
    assert {(row.pull_id, row.request_url): row.page_no for row in actual} == expected


def test_connected_components_of_paths_stars_and_random_edges(spark, either_join):
    rng = Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 200)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)] * 2
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    df = create_small_frame(spark, [*edges, (5000, 5000)], "a bigint, b bigint")
    actual = defaultdict(list)
    for node, component in connected_components(df).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(map(frozenset, components.values())))
    )


def test_exact_quantiles_match_numpy(spark):
    rng = Random(4)
    groups = {
        "one": [7.0],
        "two far apart": [1.0, 1e12],
        "ties": [5.0] * 300 + [6.0] * 300,
        "one bucket": [100 + rng.random() / 1e6 for _ in range(101)],
        None: [rng.uniform(-1e4, 1e4) for _ in range(500)] + [0.0, -0.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_small_frame(
        spark, [*rows, ("only null", None)], "name string, value double"
    )
    probabilities = {
        "least": 0.0,
        "low": 0.25,
        "middle": 0.5,
        "high": 0.95,
        "most": 1.0,
    }
    actual = exact_quantiles(df, ["name"], "value", probabilities).collect()
    assert {row.name: row.value_count for row in actual} == {
        n: len(v) for n, v in groups.items()
    }
    for name, _, *quantiles in actual:
        expected = np.quantile(groups[name], list(probabilities.values()))
        assert quantiles == pytest.approx(expected, rel=1e-13)


def test_running_counts_span_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(600).selectExpr(
        "if(id < 500, 'a', 'b') AS file", "id * id AS line", "id"
    )
    partitioned = sort_into_range_partitions(df.repartition(3), ["file", "line"])
    counters = {
        "earlier": RunningCount(["file"]),
        "earlier_even": RunningCount(["file"], "id % 2 = 0"),
    }
    actual = with_running_counts(partitioned, ["file", "line"], counters).collect()
    assert len({row.chunk for row in actual if row.file == "a"}) > 4
    assert {row.id: (row.earlier, row.earlier_even) for row in actual} == {
        n: (n % 500, (n % 500 + 1) // 2) for n in range(600)
    }


def test_state_periods_span_minute_boundaries(spark):
    rng = Random(5)
    rows, expected = [], []
    for key, (count, change_prob) in enumerate(
        [(1, 0), (80, 0), (400, 0.03), (400, 0.7), (9, 0.5)]
    ):
        state, timeline = None, []
        for second in sorted(rng.sample(range(1500), count)):
            state = rng.choice([None, 1, 2]) if rng.random() < change_prob else state
            timeline.append((datetime(2026, 3, 8) + timedelta(seconds=second), state))
        rows += [(key, seen_at, {"price": state}) for seen_at, state in timeline]
        runs = [
            list(run)
            for _, run in itertools.groupby(timeline, key=lambda event: event[1])
        ]
        ends = [run[0][0] for run in runs[1:]] + [None]
        for period_no, (run, end) in enumerate(zip(runs, ends), 1):
            expected.append((key, period_no, (run[0][1],), run[0][0], end, len(run)))
    df = create_small_frame(
        spark, rows, "key int, seen_at timestamp_ntz, state struct<price int>"
    )
    assert build_state_periods(df).orderBy("key", "period_no").collect() == expected


def compute_distance_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point[2:4]) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    central_angle = 2 * math.asin(
        math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)
    )
    return math.floor(6_371_000 * central_angle + 0.5)


@pytest.mark.parametrize("sales_per_cube", [10_000, 6])
def test_nearest_prior_sales_match_brute_force(spark, sales_per_cube):
    rng = Random(6)
    # Clusters covering a town, a street, a building, a point, a doorstep, a pole and the date line.
    clusters = [
        (34, -118, 0.03),
        (34, -118, 5e-4),
        (34.01, -118, 2e-5),
        (34.005, -118, 0),
    ]
    clusters += [(34.002, -118, 2e-6), (89.99, 0, 0.01), (-10, 180, 0.02)]
    homes = []
    for home_id in range(900):
        lat, lon, spread = rng.choice(clusters)
        lat += rng.uniform(-spread, spread)
        lon += rng.uniform(-180, 180) if lat > 89 else rng.uniform(-spread, spread)
        day = rng.choice([rng.randrange(-200, 300), 0, 1, 180, 181])
        homes.append((home_id, rng.choice("aab"), lat, (lon + 180) % 360 - 180, day))
    sales = [
        (*home[:4], home[4] - rng.choice([0, 1, 50]), home[0] * 10)
        for home in homes[::2]
    ]
    expected = []
    for home in homes:
        same_kind = [
            sale for sale in sales if sale[0] != home[0] and sale[1] == home[1]
        ]
        candidates = [sale for sale in same_kind if 1 <= home[4] - sale[4] <= 180]
        nearest = sorted(
            (compute_distance_metres(home, sale), sale[0]) for sale in candidates
        )[:5]
        expected += [
            (home[0], rank, sale_id, metres, sale_id * 10)
            for rank, (metres, sale_id) in enumerate(nearest, 1)
            if metres <= 2000
        ]
    schema = "id bigint, kind string, lat double, lon double, day int"
    actual = find_nearest_prior_sales(
        create_small_frame(spark, homes, schema),
        create_small_frame(spark, sales, f"{schema}, price int"),
        Neighbourhood(sales_per_cube=sales_per_cube),
    )
    assert sorted(actual.collect()) == expected
