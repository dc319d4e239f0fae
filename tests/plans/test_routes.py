import pytest

from hoptally.plans.routes import queries
from tests.brute_force import Graph
from tests.support import read_rows

pytestmark = pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])


def test_trip_estimates_match_shortest_distance_via_hub(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    graph = Graph(read_rows(data_dir, "route_links", "src", "dst"))
    hubs = graph.hubs(10)

    def estimate_distance(source, destination):
        if source is None or destination is None:
            return None
        hub_distances = [
            (graph.distance(source, hub), graph.distance(hub, destination))
            for hub in hubs
        ]
        return (
            0
            if source == destination
            else min(
                (sum(hops) for hops in hub_distances if -1 not in hops), default=-1
            )
        )

    trips = read_rows(data_dir, "trip_requests", "trip_id", "source", "destination")
    expected = {trip_id: estimate_distance(*endpoints) for trip_id, *endpoints in trips}
    assert dict(queries.approx_trip_distances(spark, data_dir).collect()) == expected


def test_reach_estimates_are_within_error_bounds(
    spark, request, without_broadcast, tables
):
    data_dir = request.getfixturevalue(tables)
    graph = Graph(read_rows(data_dir, "route_links", "src", "dst"))
    estimates = queries.approx_reach_counts(spark, data_dir).collect()
    assert sorted(row.city for row in estimates) == sorted(graph.cities)
    count_pairs = [
        (estimate, len(graph.within(city, 3))) for city, estimate in estimates
    ]
    assert all(
        estimate >= 1 and abs(estimate - exact) <= max(0.3 * exact, 5)
        for estimate, exact in count_pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.1 * exact, 2) for estimate, exact in count_pairs
    ) >= 0.95 * len(count_pairs)
