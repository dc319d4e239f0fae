import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from hoptally.operators.graph import legs
from hoptally.operators.graph.all_pairs import all_pairs_distances
from hoptally.operators.graph.components import (
    strongly_connected_components,
    weakly_connected_components,
)
from hoptally.operators.graph.contraction import label_connected_components
from hoptally.operators.graph.legs import HOPS_AND_STOPS, find_legs
from hoptally.operators.graph.propagation import propagate_labels
from hoptally.operators.graph.regions import Regions
from hoptally.operators.graph.relaxation import relax_edges
from hoptally.operators.graph.routing import (
    add_hops_via_landmarks,
    add_routes,
    find_nearest_origins,
)
from hoptally.sources.scratch import materialize
from hoptally.sources.tables import literal_table
from tests.brute_force import Graph
from tests.support import to_multiset

HUBS = ["H1", "H2", "H3"]
REGION_LIMITS = pytest.mark.parametrize(
    "limit", [0, 25, 1000], ids=["by joins", "mixed", "in tasks"]
)


def generate_hub_graph(seed):
    """Generate a graph whose regions vary in size and connect to hubs in both directions, one or neither.

    Some vertex names are prefixes of others, so paths sort differently when compared as concatenated strings.
    """
    rng = random.Random(seed)
    edges = [("H1", "H2"), ("H2", "H2"), ("H3", "leaf"), ("", "H1")]
    for region, (size, num_inbound, num_outbound) in enumerate(
        [(18, 3, 3), (6, 2, 2), (6, 1, 0), (5, 0, 2), (5, 0, 0)]
    ):
        names = [
            f"{region}{suffix}"
            for suffix in ["", " a", "-", "é", "\U0001f600", "～", *range(size)]
        ][:size]
        edges += [(rng.choice(names), rng.choice(names)) for _ in range(2 * size)]
        edges += [(rng.choice(HUBS), rng.choice(names)) for _ in range(num_inbound)]
        edges += [(rng.choice(names), rng.choice(HUBS)) for _ in range(num_outbound)]
    return Graph(edges)


def create_edges_df(spark, graph):
    return materialize(
        literal_table(spark, sorted(graph.edges), "src STRING, dst STRING").coalesce(1),
        "edges",
    )


def create_all_pairs_requests(spark, graph):
    pairs = list(product([*graph.cities, "unknown"], repeat=2))
    return pairs, literal_table(spark, pairs, "source STRING, destination STRING")


@REGION_LIMITS
@pytest.mark.parametrize("seed", [1, 2])
def test_routes_are_lexicographically_smallest_shortest_paths(spark, seed, limit):
    graph = generate_hub_graph(seed)
    regions = Regions.of(
        create_edges_df(spark, graph), HUBS[seed - 1 :], edges_per_task=limit
    )
    assert (regions.large is None) == (limit == 1000) and regions.small.isEmpty() == (
        limit == 0
    )
    pairs, requests_df = create_all_pairs_requests(spark, graph)
    routes = [graph.routes(source).get(destination) for source, destination in pairs]
    expected = [
        (*pair, route and (len(route) - 1, route[1:]))
        for pair, route in zip(pairs, routes)
    ]
    assert to_multiset(add_routes(regions, requests_df, HOPS_AND_STOPS)) == to_multiset(
        expected
    )


def test_salted_join_search_is_exact_with_early_termination(spark, without_broadcast):
    graph = generate_hub_graph(3)
    pairs = random.Random(0).sample(
        sorted(create_all_pairs_requests(spark, graph)[0]), 60
    )
    regions = Regions.of(create_edges_df(spark, graph), ["H1"], edges_per_task=0)
    routes_df = add_routes(
        regions, literal_table(spark, pairs, "source STRING, destination STRING")
    )
    assert to_multiset(routes_df.fillna(-1)) == to_multiset(
        (*pair, graph.distance(*pair)) for pair in pairs
    )


@pytest.mark.parametrize("limit", [25, 1000], ids=["mixed", "in tasks"])
def test_hops_via_landmarks_with_subset_of_hubs(spark, limit):
    graph = generate_hub_graph(4)
    pairs, requests_df = create_all_pairs_requests(spark, graph)

    def compute_expected_hops(source, destination):
        hub_distances = [
            (graph.distance(source, hub), graph.distance(hub, destination))
            for hub in HUBS[1:]
        ]
        return (
            0
            if source == destination
            else min(
                (sum(hops) for hops in hub_distances if -1 not in hops), default=None
            )
        )

    regions = Regions.of(create_edges_df(spark, graph), HUBS, edges_per_task=limit)
    assert to_multiset(
        add_hops_via_landmarks(regions, requests_df, HUBS[1:])
    ) == to_multiset((*pair, compute_expected_hops(*pair)) for pair in pairs)


@pytest.mark.parametrize("limit", [0, 1000], ids=["by joins", "in tasks"])
def test_nearest_origins(spark, limit):
    graph = generate_hub_graph(5)
    origins = ["H3", "H2", "", "unknown"]
    expected = {}
    for origin in sorted(graph.cities.intersection(origins)):
        for city, route in graph.routes(origin).items():
            expected[city] = min(
                expected.get(city, (len(route), "")), (len(route) - 1, origin)
            )
    nearest_df = find_nearest_origins(
        create_edges_df(spark, graph), origins, limit
    ).select("city", "distance", "origin")
    assert to_multiset(nearest_df) == to_multiset(
        (city, *label) for city, label in expected.items()
    )


def test_leg_search_is_limited_to_hubs_and_requested_cities(spark):
    regions = Regions.of(create_edges_df(spark, generate_hub_graph(1)), HUBS)
    assert {leg.source for leg in find_legs(regions).collect()} == set(HUBS)
    leg_rows = find_legs(
        regions,
        literal_table(spark, [("0", "0 a")], "source STRING, destination STRING"),
    ).collect()
    assert {leg.source for leg in leg_rows} <= {"0", *HUBS} and {
        leg.destination for leg in leg_rows
    } <= {"0 a", *HUBS}


@pytest.mark.parametrize(
    ("side", "requests_per_row"), [(160, legs.REQUESTS_PER_ROW), (20, 50)]
)
def test_grid_without_hubs_stores_one_leg_per_trip(
    spark, monkeypatch, side, requests_per_row
):
    monkeypatch.setattr(legs, "REQUESTS_PER_ROW", requests_per_row)
    cells = list(product(range(side), repeat=2))
    rng = random.Random(0)
    edges = [
        ((x, y), neighbor)
        for x, y in cells
        for neighbor in [(x + 1, y), (x, y + 1)]
        if max(neighbor) < side
    ]
    regions = Regions.of(
        create_edges_df(spark, Graph((str(a), str(b)) for a, b in edges).undirected())
    )
    trips = {tuple(rng.sample(cells, 2)) for _ in range(200)}
    requests_df = literal_table(
        spark, [(str(a), str(b)) for a, b in trips], "source STRING, destination STRING"
    )
    expected = [(str(a), str(b), abs(a[0] - b[0]) + abs(a[1] - b[1])) for a, b in trips]
    assert to_multiset(find_legs(regions, requests_df)) == to_multiset(expected)


def test_lower_degree_junctions_become_hubs_to_keep_regions_small(spark):
    town_edges = [(f"town {n}", f"village {n}") for n in range(1600)]
    junction_edges = [(f"junction {n % 40}", f"town {n}") for n in range(1600)]
    graph = Graph(
        [*town_edges, *junction_edges, *((village, "hub") for _, village in town_edges)]
    )
    regions = Regions.of(create_edges_df(spark, graph), edges_per_task=3)
    assert len(regions.hubs) == 41 and regions.large is None


def test_routes_have_no_hop_limit(spark):
    chain = Graph((f"{n:04}", f"{n + 1:04}") for n in range(3000))
    requests_df = literal_table(
        spark, [("0000", "3000"), ("3000", "0000")], "source STRING, destination STRING"
    )
    routes_df = add_routes(Regions.of(create_edges_df(spark, chain)), requests_df)
    assert to_multiset(routes_df.select("label")) == to_multiset([(3000,), (None,)])


def test_propagation_returns_only_improved_labels_at_any_depth(spark):
    chain = Graph((str(n), str(n + 1)) for n in range(22))
    known_df = literal_table(spark, [("3", 9), ("20", 20)], "city STRING, label INT")
    seeds_df = literal_table(spark, [("0", 0), ("0", 4)], "city STRING, label INT")
    improved_df = propagate_labels(
        create_edges_df(spark, chain), seeds_df, F.col("label") + 1, known=known_df
    )
    assert to_multiset(improved_df) == to_multiset((str(n), n) for n in range(20))


@pytest.mark.parametrize("edges_per_task", [30, 1000])
def test_relaxation_is_exact_regardless_of_partition_size(spark, edges_per_task):
    graph = generate_hub_graph(1)
    edges_df = materialize(create_edges_df(spark, graph).repartition(4), "edges")
    seeds_df = literal_table(spark, [("H1", 0)], "city STRING, label INT")
    expected = [
        (city, 10 * (len(route) - 1)) for city, route in graph.routes("H1").items()
    ]
    assert to_multiset(
        relax_edges(edges_df, seeds_df, hop_cost=10, edges_per_task=edges_per_task)
    ) == to_multiset(expected)


@pytest.fixture
def task_loads(spark, monkeypatch):
    """Record the number of edges per partition for each `mapInArrow` pass."""
    partition_sizes = []
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_partition_sizes(df, *args):
        partition_sizes.append(
            [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
        )
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", record_partition_sizes)
    return partition_sizes


def test_small_graph_relaxation_uses_multiple_tasks_and_few_passes(spark, task_loads):
    graph = Graph(
        (f"{branch}.{n}" if n else "hub", f"{branch}.{n + 1}")
        for branch in range(40)
        for n in range(30)
    )
    distances_df = relax_edges(
        create_edges_df(spark, graph),
        literal_table(spark, [("hub", 0)], "city STRING, label INT"),
    )
    assert to_multiset(distances_df) == to_multiset(
        (city, len(route) - 1) for city, route in graph.routes("hub").items()
    )
    assert max(task_loads[-1]) < len(graph.edges) / 2 and len(task_loads) < 10


def test_small_graph_contraction_uses_multiple_tasks(spark, task_loads):
    edges_df = materialize(
        spark.range(1, 1000, numPartitions=1).selectExpr("0L AS src", "id AS dst"),
        "edges",
    )
    labels = label_connected_components(edges_df, 999).collect()
    assert len(labels) == 1000 and len({row.label for row in labels}) == 1
    assert max(size for partition_sizes in task_loads for size in partition_sizes) < 500


@REGION_LIMITS
def test_strongly_connected_components(spark, limit):
    graph = generate_hub_graph(6)
    regions = Regions.of(create_edges_df(spark, graph), HUBS, edges_per_task=limit)
    assert to_multiset(strongly_connected_components(regions)) == to_multiset(
        graph.components()
    )


def test_cycle_across_regions_forms_one_component(spark):
    graph = Graph(
        [
            ("H1", "a"),
            ("a", "H2"),
            ("H2", "b"),
            ("b", "H1"),
            ("H2", "c"),
            ("c", "H3"),
            ("H3", "d"),
        ]
    )
    components_df = strongly_connected_components(
        Regions.of(create_edges_df(spark, graph), HUBS)
    )
    assert to_multiset(components_df) == to_multiset(graph.components())


def test_weakly_connected_components(spark):
    graph = generate_hub_graph(7)
    assert to_multiset(
        weakly_connected_components(create_edges_df(spark, graph))
    ) == to_multiset(graph.undirected().components())


def test_multi_pass_contraction_with_small_partitions(spark):
    chain_edges = [(n, n + 1) for n in range(-1500, 1500) if n % 1000 != 999]
    star_edges = [(n, 5000) for n in range(5000, 5900)]
    edges_df = literal_table(
        spark, chain_edges + star_edges, "src BIGINT, dst BIGINT"
    ).repartition(16)
    labels = label_connected_components(
        edges_df, len(chain_edges + star_edges), edges_per_merge=100
    ).collect()
    assert sorted(row.id for row in labels) == [*range(-1500, 1501), *range(5000, 5900)]
    assert all(row.label // 1000 == row.id // 1000 for row in labels)
    assert len({row.label for row in labels}) == 5


def test_all_pairs_handles_multiple_graphs_and_splits_large_graph_across_partitions(
    spark,
):
    rng = random.Random(8)
    graphs = [generate_hub_graph(seed) for seed in range(5)]
    graphs.append(
        Graph((str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(500))
    )
    rows = [
        (graph_id, [city for edge in graph.edges for city in edge])
        for graph_id, graph in enumerate(graphs)
    ]
    distances_df = all_pairs_distances(
        literal_table(spark, rows, "number INT, ends ARRAY<STRING>"),
        ["number"],
        with_stops=True,
    )
    expected = [
        (
            graph_id,
            a,
            b,
            graph.distance(a, b),
            graph.routes(a)[b][1:] if b in graph.routes(a) else None,
        )
        for graph_id, graph in enumerate(graphs)
        for a, b in product(graph.cities, repeat=2)
    ]
    assert to_multiset(distances_df) == to_multiset(expected)
    assert (
        distances_df.where("number = 5")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_all_pairs_filters_by_sources_and_targets(spark):
    rows = [
        (1, list("abbc"), ["a", "c", "z"], ["b", "z"]),
        (2, list("zb"), [], ["b"]),
        (3, list("az"), ["a"], []),
    ]
    graphs_df = literal_table(
        spark,
        rows,
        "n INT, ends ARRAY<STRING>, sources ARRAY<STRING>, targets ARRAY<STRING>",
    )
    assert to_multiset(all_pairs_distances(graphs_df, ["n"])) == to_multiset(
        [(1, "a", "b", 1), (1, "c", "b", -1)]
    )
