"""Test the network analyses against reference implementations and handcrafted cases."""

import heapq
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from flagfall.network import queries, supply
from flagfall.network.shifts import estimate_driver_shifts
from flagfall.operators.fixed_point import solve_fixed_point
from flagfall.operators.shortest_paths import compute_shortest_paths
from tests.builders import make_fact_df, collect_as_dict, route, collect_rows, trip
from tests.comparison import select


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    ids = [
        row["location_id"] for row in select(data_dir, "SELECT location_id FROM zones")
    ]
    index_by_id = {location_id: index for index, location_id in enumerate(ids)}
    trip_counts = np.zeros((len(ids), len(ids)))
    for row in select(
        data_dir, "SELECT pickup_location_id a, dropoff_location_id b FROM loadable"
    ):
        if row["a"] in index_by_id and row["b"] in index_by_id:
            trip_counts[index_by_id[row["a"]], index_by_id[row["b"]]] += 1
    out_degree = trip_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, trip_counts / np.maximum(out_degree, 1), 1 / len(ids)
    )
    expected_scores = np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / len(ids), 512
    )[0]

    rows = sorted(
        queries.zone_flow_rank(spark, data_dir).collect(),
        key=lambda r: index_by_id[r[0]],
    )
    assert [row[:3] for row in rows] == list(
        zip(ids, trip_counts.sum(axis=1), trip_counts.sum(axis=0))
    )
    np.testing.assert_allclose(
        [row.flow_score for row in rows], expected_scores, rtol=1e-9
    )


def test_earning_potential_satisfies_bellman_equation(spark, data_dir):
    states = select(
        data_dir,
        """
        SELECT pickup_location_id, pickup_hour, list({
            bill: total_amount, place: dropoff_location_id, hour: hour(dropoff_datetime)
        }) AS trips
        FROM trips
        WHERE secs >= 60 AND total_amount > 0 AND total_amount <= 500
          AND 0 NOT IN (pickup_location_id, dropoff_location_id)
        GROUP BY ALL
        """,
    )
    rows = {
        row[:2]: row
        for row in queries.zone_earning_potential(spark, data_dir).collect()
    }
    state_values = {state: row.earning_potential for state, row in rows.items()}
    assert len(rows) == len(states)
    for state in states:
        row, trips = (
            rows[state["pickup_location_id"], state["pickup_hour"]],
            state["trips"],
        )
        avg_revenue = np.mean([t["bill"] for t in trips])
        avg_next_value = np.mean(
            [state_values.get((t["place"], t["hour"]), 0) for t in trips]
        )
        assert row[2:] == pytest.approx(
            (len(trips), avg_revenue, avg_revenue + 0.8 * avg_next_value), rel=1e-10
        )


def test_fixed_point_matches_direct_solution(spark):
    rng = np.random.default_rng(5)
    weights = rng.random((30, 30)) * (rng.random((30, 30)) < 0.3)
    weights *= 0.85 / weights.sum(axis=1, keepdims=True)
    base_values = rng.random(30)
    edges = [(int(a), int(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())]
    edges.append((0, 99, 0.5))
    solution_df = solve_fixed_point(
        spark.createDataFrame(
            list(enumerate(base_values.tolist())), "node long, base double"
        ),
        spark.createDataFrame(edges, "node long, source_node long, weight double"),
        ["node"],
    )
    expected = np.linalg.solve(np.eye(30) - weights, base_values)
    assert collect_as_dict(solution_df, "node", "value") == pytest.approx(
        dict(enumerate(expected)), rel=1e-9
    )


def test_shifts_match_sequential_reference(spark, data_dir):
    trips = select(
        data_dir,
        """
        SELECT date_trunc('second', pickup_datetime) AS begins,
               date_trunc('second', dropoff_datetime) AS ends,
               pickup_location_id, dropoff_location_id, total_amount, taxi_type, secs
        FROM trips
        WHERE secs >= 60 AND taxi_type IN ('yellow', 'green')
          AND 0 NOT IN (pickup_location_id, dropoff_location_id)
        ORDER BY ALL
        """,
    )
    expected, queues = [], defaultdict(list)
    for index, row in enumerate(trips):
        pickup_time, dropoff_time, origin, target, amount, fleet, seconds = row.values()
        queue = queues[fleet, origin]
        while queue and pickup_time - queue[0][0] > timedelta(hours=1):
            heapq.heappop(queue)
        if queue and queue[0][0] <= pickup_time:
            shift = heapq.heappop(queue)[2]
        else:
            expected.append(
                shift := [fleet, pickup_time, origin, None, None, 0, 0, 0.0]
            )
        shift[3:] = (
            dropoff_time,
            target,
            shift[5] + 1,
            shift[6] + seconds,
            shift[7] + amount,
        )
        heapq.heappush(queues[fleet, target], (dropoff_time, index, shift))

    rows = sorted(queries.estimate_driver_shifts(spark, data_dir).collect())
    assert [list(row[:7]) for row in rows] == [shift[:7] for shift in sorted(expected)]
    assert max(row.trips_count for row in rows) > 2
    revenues = np.array([row.total_revenue for row in rows])
    hours = np.array(
        [(row.shift_end - row.shift_start).total_seconds() / 3600 for row in rows]
    )
    np.testing.assert_allclose(
        revenues, [shift[7] for shift in sorted(expected)], atol=0.0051
    )
    np.testing.assert_allclose([row.revenue_per_hour for row in rows], revenues / hours)


@pytest.mark.parametrize("max_wait", [0, 3600, 9000])
def test_shifts_preserve_fifo_order_with_ties_duplicates_and_long_trips(
    spark, max_wait
):
    # Align synthetic trips to a half-hour grid so timestamps tie and fall on time bucket boundaries.
    rng, trips = np.random.default_rng(7), []
    for _ in range(1500):
        pickup_time = datetime(2024, 1, 10) + timedelta(
            minutes=30 * int(rng.integers(120))
        )
        seconds = int(rng.choice([1800, 3600, 5400, 90_000], p=[0.6, 0.25, 0.1, 0.05]))
        origin, target = rng.choice([-4, 1, 2, 2**40], 2).tolist()
        amount = float(rng.integers(-8, 40) / 4)
        trips += [(pickup_time, seconds, origin, target, amount)] * int(
            rng.choice([1, 1, 3])
        )

    expected, queues = [], defaultdict(list)
    for index, (pickup_time, seconds, origin, target, amount) in enumerate(
        sorted(trips)
    ):
        queue = queues[origin]
        dropoff_time = pickup_time + timedelta(seconds=seconds)
        while queue and pickup_time - queue[0][0] > timedelta(seconds=max_wait):
            heapq.heappop(queue)
        if queue and queue[0][0] <= pickup_time:
            shift = heapq.heappop(queue)[2]
        else:
            expected.append(shift := [pickup_time, origin, None, None, 0, 0, 0.0])
        shift[2:] = (
            dropoff_time,
            target,
            shift[4] + 1,
            shift[5] + seconds,
            shift[6] + amount,
        )
        heapq.heappush(queues[target], (dropoff_time, index, shift))

    rows = [
        trip(str(pickup_time), seconds, **route(origin, target), total_amount=amount)
        for pickup_time, seconds, origin, target, amount in trips
    ]
    shifts_df = estimate_driver_shifts(make_fact_df(spark, rows), max_wait)
    assert sorted(list(row[1:8]) for row in shifts_df.collect()) == sorted(expected)


def test_six_month_shift_is_not_split(spark):
    start, count = datetime(2024, 1, 1, 0, 30), 1100
    pickups = [start + timedelta(hours=4 * i) for i in range(count)]
    trips = [trip(str(pickup), 3 * 3600, **route(1, 1)) for pickup in pickups]
    shifts_df = estimate_driver_shifts(make_fact_df(spark, trips)).drop(
        "revenue_per_hour"
    )
    end = pickups[-1] + timedelta(hours=3)
    assert collect_rows(shifts_df) == [
        ("yellow", start, 1, end, 1, count, count * 3 * 3600, count * 10.0)
    ]


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    edges = select(
        data_dir,
        """
        SELECT pickup_location_id AS a, dropoff_location_id AS b, median(secs) AS time
        FROM (
            SELECT *, floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime)) AS secs
            FROM loadable
        )
        WHERE secs >= 60 AND a != b
          AND a IN (SELECT location_id FROM zones) AND b IN (SELECT location_id FROM zones)
        GROUP BY ALL HAVING count(*) >= 3
        """,
    )
    direct_times = {(edge["a"], edge["b"]): edge["time"] for edge in edges}
    min_costs = {pair: (time, 1) for pair, time in direct_times.items()}
    for via in {a for a, _ in direct_times}:
        incoming = [(a, cost) for (a, b), cost in min_costs.items() if b == via]
        outgoing = [(b, cost) for (a, b), cost in min_costs.items() if a == via]
        for a, in_cost in incoming:
            for b, out_cost in outgoing:
                candidate_cost = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
                if a != b and candidate_cost < min_costs.get((a, b), (np.inf, 0)):
                    min_costs[a, b] = candidate_cost
    expected = [
        (*pair, *cost, direct_times.get(pair)) for pair, cost in min_costs.items()
    ]
    assert sorted(collect_rows(queries.fastest_zone_paths(spark, data_dir))) == sorted(
        expected
    )


def test_shortest_paths_handle_long_chains_and_break_ties_by_hop_count(spark):
    chain_edges = [(node, node + 1, 1) for node in range(11)]
    edges_df = spark.createDataFrame(
        [*chain_edges, (0, 3, 3), (0, 11, 50)], "origin long, target long, length long"
    )
    paths = {row[:2]: row[2:] for row in compute_shortest_paths(edges_df).collect()}
    assert len(paths) == 66
    assert paths[0, 3] == (3, 1, 3)
    assert paths[0, 11] == (11, 9, 50)
    assert paths[1, 11] == (10, 10, None)


def test_peak_concurrency_includes_overnight_trips_and_treats_dropoff_as_exclusive(
    spark,
):
    trips = [
        trip("2024-01-08 23:00", seconds=3 * 86400),
        trip("2024-01-10 08:00", seconds=600),
        trip("2024-01-10 08:10", seconds=600),
        trip("2024-01-11 08:00:00.25", seconds=0.5),
        trip("2024-01-11 08:00:00.5", seconds=5),
        trip("2024-01-11 09:00", seconds=0),
    ]
    assert sorted(
        collect_rows(supply.peak_trips_in_progress(make_fact_df(spark, trips)))
    ) == [
        (date(2024, 1, 8), "yellow", 1, 1, datetime(2024, 1, 8, 23)),
        (date(2024, 1, 10), "yellow", 2, 2, datetime(2024, 1, 10, 8)),
        (date(2024, 1, 11), "yellow", 2, 3, datetime(2024, 1, 11, 8, 0, 0, 500000)),
    ]


def test_pickup_wait_spans_midnight_and_excludes_waits_over_one_hour(spark):
    dropoff_times = (
        "2024-01-10 23:29:59",
        "2024-01-10 23:30:00",
        "2024-01-11 00:30:00",
    )
    arrivals = [
        trip("2024-01-10 20:00", dropoff_datetime=datetime.fromisoformat(ts))
        for ts in dropoff_times
    ]
    pickups = [
        trip("2024-01-11 00:30", **route(2, None)),
        trip("2024-01-10 23:40", **route(2, None), taxi_type="green"),
    ]
    waits_df = supply.wait_for_next_pickup(make_fact_df(spark, arrivals + pickups))
    assert collect_rows(waits_df) == [("yellow", 2, 3, 2, 1800.0, 1800.0)]
