"""Streaming jobs that maintain distance tables from graph messages, row-level changes and new links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.graph.all_pairs import all_pairs_distances
from hoptally.operators.graph.edges import NO_ROUTE, cities, get_valid_edges
from hoptally.operators.graph.relaxation import relax_edges
from hoptally.operators.joins import lookup_join
from hoptally.plans.distances.changes import (
    DISTANCE_KEY,
    DISTANCE_SCHEMA,
    get_latest_changes,
)
from hoptally.plans.networks.distances import NETWORK_KEY, filter_newer_graphs
from hoptally.plans.networks.messages import split_graphs_and_rejects
from hoptally.sources.tables import SCHEMAS
from hoptally.streaming.job import StreamJob
from hoptally.streaming.sinks import AppendTable, UpsertTable

_GRAPH_SCHEMA = (
    "network_id BIGINT, sent_at TIMESTAMP_NTZ, message_id BIGINT, ends ARRAY<STRING>"
)


def distance_refresh(messages: DataFrame, folder: str) -> StreamJob:
    """Replace a network's distances whenever a valid message is newer than its current graph.

    Older and redelivered messages have no effect. Malformed ones are written to `<folder>/malformed`.
    """
    spark = messages.sparkSession
    schema = f"{DISTANCE_SCHEMA}, message_id BIGINT"
    malformed_table = AppendTable(
        spark, f"{folder}/malformed", f"{SCHEMAS['route_messages']}, reason STRING"
    )
    graphs_table = UpsertTable(spark, f"{folder}/graphs", _GRAPH_SCHEMA, NETWORK_KEY)
    distances_table = UpsertTable(
        spark, f"{folder}/distances", schema, NETWORK_KEY, one_row_per_key=False
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df, malformed_df = split_graphs_and_rejects(batch_df)
        malformed_table.append(malformed_df, batch_id)
        newer_df = graphs_table.upsert(
            filter_newer_graphs(
                latest_df, graphs_table.read(before=batch_id, keys=latest_df)
            ),
            batch_id,
        )
        distances_table.upsert(
            all_pairs_distances(newer_df, ["network_id", "message_id"]), batch_id
        )

    return StreamJob(messages, folder, process_batch, distances_table.read)


def distance_changes(changes: DataFrame, initial: DataFrame, folder: str) -> StreamJob:
    """Apply puts and deletes to a table initialized from `initial`.

    The state store keeps the latest change per key, including deletes as tombstones, so a
    late-arriving put cannot restore a row removed by a newer delete.
    """
    schema = f"{DISTANCE_SCHEMA}, change_id BIGINT, kind STRING"
    distances_table = UpsertTable(
        changes.sparkSession, f"{folder}/distances", schema, DISTANCE_KEY
    )
    distances_table.create_if_absent(initial)

    def read_active_rows() -> DataFrame:
        return (
            distances_table.read().where("kind IS DISTINCT FROM 'delete'").drop("kind")
        )

    return StreamJob(
        get_latest_changes(changes).drop("changed_at"),
        folder,
        distances_table.upsert,
        read_active_rows,
    )


def most_requested_source(trips_df: DataFrame) -> str | None:
    """Return the source with the most trips, breaking ties by ascending name."""
    top_row = (
        trips_df.where("source IS NOT NULL")
        .groupBy("source")
        .count()
        .orderBy(F.desc("count"), "source")
        .first()
    )
    return top_row.source if top_row else None


def origin_distances(links_df: DataFrame, origin: str | None, folder: str) -> StreamJob:
    """Maintain each city's hop count from `origin`, or -1 if unreachable, as links are added.

    New links can only shorten routes. Each batch therefore relaxes edges starting from only the cities
    whose distance its links reduce, and writes only new cities and changed distances.
    """
    edges_table = AppendTable(
        links_df.sparkSession, f"{folder}/edges", "src STRING, dst STRING"
    )
    distances_table = UpsertTable(
        links_df.sparkSession,
        f"{folder}/distances",
        "city STRING, distance INT",
        ["city"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_edges_df = edges_table.append(get_valid_edges(batch_df), batch_id)
        # A city's current distance is its minimum, so superseded rows are harmless and need no deduplication.
        existing_df = distances_table.read_unmerged(before=batch_id)
        reachable_df = existing_df.where(F.col("distance") != NO_ROUTE).toDF(
            "city", "label"
        )
        origin_df = (
            cities(new_edges_df)
            .where(F.col("city") == origin)
            .withColumn("label", F.lit(0))
        )
        candidates_df = lookup_join(
            new_edges_df, reachable_df.toDF("src", "label"), ["src"], "inner"
        ).selectExpr("dst", "label + 1")
        improved_df = relax_edges(
            edges_table.read(before=batch_id + 1),
            origin_df.union(candidates_df),
            known=reachable_df,
        )
        new_cities_df = lookup_join(
            cities(new_edges_df), existing_df, ["city"], "left_anti"
        ).withColumn("label", F.lit(NO_ROUTE))
        distances_table.upsert(
            improved_df.union(new_cities_df)
            .groupBy("city")
            .agg(F.expr("int(max(label)) AS distance")),
            batch_id,
        )

    return StreamJob(links_df, folder, process_batch, distances_table.read)
