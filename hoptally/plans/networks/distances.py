"""Jobs that compute and maintain all-pairs hop distances between each network's cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptally.functions.routes import parse_edge_endpoints, path_text
from hoptally.operators.graph.all_pairs import all_pairs_distances
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import materialize_summary
from hoptally.operators.ranking import top_k
from hoptally.plans.distances.changes import (
    DISTANCE_KEY,
    DISTANCE_SCHEMA,
    DISTANCE_TABLE,
)
from hoptally.plans.networks.messages import (
    MESSAGE_ORDER,
    get_current_graphs,
    split_graphs_and_rejects,
    get_valid_messages,
)
from hoptally.sources.files import write_parquet
from hoptally.sources.scratch import materialize
from hoptally.sources.stored_table import StoredTable, table_data_folder

NETWORK_KEY = ["network_id"]


def compute_current_distances(messages: DataFrame) -> DataFrame:
    """Compute all-pairs distances for each network's current graph.

    A graph with V cities yields V^2 rows. The distance is 0 from a city to itself and -1 if unreachable.
    """
    return all_pairs_distances(get_current_graphs(messages), NETWORK_KEY)


def refresh_distances(
    messages: DataFrame,
    folder: str,
    table_name: str = DISTANCE_TABLE,
    start_from: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Replace the rows of every network that has a newer valid message, and return the whole table.

    The table is stored under `folder`. If absent, it is created empty or seeded from the files at `start_from`.
    Messages are validated first: malformed ones are written to `<folder>/malformed` and skipped.
    Rows are versioned by message timestamp and ID, so out-of-order and redelivered messages are also ignored.
    """
    graphs, malformed = split_graphs_and_rejects(messages)
    schema = f"{DISTANCE_SCHEMA}, sent_at TIMESTAMP_NTZ, message_id BIGINT"
    table = StoredTable.open(
        messages.sparkSession, table_name, folder, schema, start_from, buckets
    )
    write_parquet(malformed, f"{folder}/malformed")
    newer_graphs = materialize(
        filter_newer_graphs(graphs, table.read_around(graphs)), "graphs"
    )
    return table.replace_keys(
        NETWORK_KEY,
        newer_graphs,
        all_pairs_distances(newer_graphs, [*NETWORK_KEY, *MESSAGE_ORDER]),
    ).drop(*MESSAGE_ORDER)


def filter_newer_graphs(graphs: DataFrame, stored_distances: DataFrame) -> DataFrame:
    """Return the graphs that are newer than their network's latest stored version, or have no stored version."""
    version = F.struct(*MESSAGE_ORDER)
    stored_versions = (
        stored_distances.select(*NETWORK_KEY, *MESSAGE_ORDER).dropna().distinct()
    )
    joined = graphs.join(
        stored_versions.groupBy(*NETWORK_KEY).agg(F.max(version).alias("in_force")),
        NETWORK_KEY,
        "left",
    )
    return joined.where(
        F.col("in_force").isNull() | (version > F.col("in_force"))
    ).drop("in_force")


def read_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that `refresh_distances` maintains under `folder`. Works from any Spark session."""
    return (
        spark.read.schema(DISTANCE_SCHEMA)
        .parquet(table_data_folder(folder))
        .select(*DISTANCE_KEY, "distance")
    )


def store_shortest_paths(messages: DataFrame, destination: str) -> DataFrame:
    """Overwrite `destination` with the current distances and each pair's shortest `path`, and return them.

    Ties are broken lexicographically by city sequence. Unreachable pairs have a null path.
    """
    routes = all_pairs_distances(
        get_current_graphs(messages), NETWORK_KEY, with_stops=True
    )
    return write_parquet(
        routes.withColumn("path", path_text("source", "stops")).drop("stops"),
        destination,
    )


def distance_histogram(distances: DataFrame) -> DataFrame:
    """Count city pairs by network and distance."""
    return distances.groupBy("network_id", "distance").agg(F.count("*").alias("pairs"))


def closeness(distances: DataFrame) -> DataFrame:
    """Compute each city's count of other reachable cities, maximum distance and harmonic closeness centrality."""
    hops = F.when(F.col("distance") > 0, F.col("distance"))
    return distances.groupBy("network_id", F.col("source").alias("city")).agg(
        F.count(hops).alias("reachable"),
        F.max("distance").alias("farthest"),
        F.coalesce(F.sum(1 / hops), F.lit(0.0)).alias("closeness"),
    )


def find_changed_distances(messages: DataFrame) -> DataFrame:
    """Return the pairs whose distance differs between each network's two latest valid graphs.

    A pair's distance is null for a graph that lacks either city. Networks with only one graph, or
    whose two latest graphs are identical, are skipped.
    """
    network_window = Window.partitionBy("network_id")
    latest_two_graphs = (
        top_k(
            get_valid_messages(messages).distinct(),
            NETWORK_KEY,
            [F.desc("sent_at"), F.desc("message_id")],
            2,
        )
        .withColumn(
            "differ",
            F.min("graph").over(network_window) != F.max("graph").over(network_window),
        )
        .where("differ")
        .select(
            "network_id",
            (F.col("rank") == 1).alias("is_new"),
            parse_edge_endpoints("graph").alias("ends"),
        )
    )
    return (
        all_pairs_distances(latest_two_graphs, ["network_id", "is_new"])
        .groupBy(*DISTANCE_KEY)
        .agg(
            F.max(F.when(~F.col("is_new"), F.col("distance"))).alias("old_distance"),
            F.max(F.when(F.col("is_new"), F.col("distance"))).alias("new_distance"),
        )
        .where("old_distance IS DISTINCT FROM new_distance")
    )


def compare_with_stored(messages: DataFrame, stored_distances: DataFrame) -> DataFrame:
    """Reconcile stored and expected distances for the networks that have a current graph.

    Each pair's `finding` is 'correct', 'wrong' (mismatched or null distance), 'missing' (not stored) or
    'stale' (not expected). `expected` is the recomputed distance.
    """
    graphs = materialize_summary(get_current_graphs(messages), "graphs")
    expected = all_pairs_distances(graphs, NETWORK_KEY).withColumnRenamed(
        "distance", "expected"
    )
    actual = lookup_join(
        stored_distances, graphs.select(*NETWORK_KEY), NETWORK_KEY, "left_semi"
    )
    finding = (
        F.when(F.col("expected").isNull(), "stale")
        .when(F.col("is_stored").isNull(), "missing")
        .when(F.col("expected") == F.col("distance"), "correct")
        .otherwise("wrong")
    )
    joined = expected.join(
        actual.withColumn("is_stored", F.lit(True)), DISTANCE_KEY, "full"
    )
    return joined.select(*DISTANCE_KEY, "expected", finding.alias("finding"))


def audit_distances(messages: DataFrame, stored_distances: DataFrame) -> DataFrame:
    """Count the correct, wrong, missing and stale rows of each network that has a current graph."""
    counts = [
        F.count_if(F.col("finding") == finding).alias(finding)
        for finding in ("correct", "wrong", "missing", "stale")
    ]
    return (
        compare_with_stored(messages, stored_distances)
        .groupBy("network_id")
        .agg(*counts)
    )


def compute_repair_changes(
    messages: DataFrame, stored_distances: DataFrame
) -> DataFrame:
    """Return the minimal puts and deletes to repair `stored_distances`, for when a full reload is too expensive."""
    return (
        compare_with_stored(messages, stored_distances)
        .where("finding != 'correct'")
        .selectExpr(
            *DISTANCE_KEY,
            "if(finding = 'stale', 'delete', 'put') AS kind",
            "expected AS distance",
        )
    )
