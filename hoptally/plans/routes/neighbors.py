"""Adjacency lists that preserve input order, duplicate links and self-loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.operators.concat import concat_segments, merge_segments

# Link IDs are unique, so a segment contains at most 2**20 links.
SEGMENT_BITS = 20


def neighbor_segments(links: DataFrame) -> DataFrame:
    """Build each city's adjacency list as numbered, size-bounded segments, to support hubs of any degree."""
    valid_links = links.where("src IS NOT NULL AND dst IS NOT NULL")
    return concat_segments(
        valid_links,
        "src",
        F.shiftright("link_id", SEGMENT_BITS),
        ["link_id"],
        F.col("dst"),
    )


def build_adjacency_lists(links: DataFrame) -> DataFrame:
    """Return each city's `neighbors` as a comma-separated string, with the link count in `links`."""
    return merge_segments(neighbor_segments(links), "src").toDF(
        "src", "neighbors", "links"
    )
