"""Network job entry points that read input tables from a directory and write to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.plans.distances.changes import DISTANCE_TABLE
from hoptally.plans.networks import distances, messages
from hoptally.sources.scratch import scratch_folder, scratch_name
from hoptally.sources.tables import load_table, table_path


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "route_messages")


def refresh_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored distance table from each network's latest graph and return it."""
    return distances.refresh_distances(
        _load_messages(spark, data_dir),
        scratch_folder(spark, DISTANCE_TABLE),
        scratch_name(DISTANCE_TABLE),
        start_from=table_path(data_dir, "stored_distances"),
    )


def validate_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graph message's validation status and quarantine invalid messages."""
    return messages.validate_messages(
        _load_messages(spark, data_dir), scratch_folder(spark, "checked-messages")
    )


def parse_route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each graph message into numbered edges, flagging malformed edges as errors."""
    return messages.parse_edges(_load_messages(spark, data_dir))


def encode_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each network's graph message from its stored one-hop distances for backup or replay."""
    return messages.encode_messages(
        load_table(spark, data_dir, "stored_distances"), scratch_folder(spark, "backup")
    )


def all_pairs_paths_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the shortest path and its length for all city pairs in each network."""
    return distances.store_shortest_paths(
        _load_messages(spark, data_dir), scratch_folder(spark, "shortest-paths")
    )


def network_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each network's city pairs by hop distance, showing its diameter and number of unreachable pairs."""
    return distances.distance_histogram(
        distances.compute_current_distances(_load_messages(spark, data_dir))
    )


def city_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's harmonic closeness centrality within its network."""
    return distances.closeness(
        distances.compute_current_distances(_load_messages(spark, data_dir))
    )


def distance_diff_between_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distances that changed between each network's two latest valid graphs."""
    return distances.find_changed_distances(_load_messages(spark, data_dir))


def audit_stored_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored distance table against distances recomputed from the current graphs."""
    return distances.audit_distances(
        _load_messages(spark, data_dir), load_table(spark, data_dir, "stored_distances")
    )


def distance_repair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal puts and deletes that bring the stored distance table up to date."""
    return distances.compute_repair_changes(
        _load_messages(spark, data_dir), load_table(spark, data_dir, "stored_distances")
    )
