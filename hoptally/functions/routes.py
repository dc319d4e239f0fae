"""String formats for graphs and routes: 'A->B,B->C' is a graph with two edges, and 'A->B->C' is a route.

City names are case-sensitive, are never trimmed and may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARROW = "->"

# Possessive quantifiers keep matching linear and avoid stack overflows on large graphs.
_NAME = "(?:[^,-]++|-(?!>))*+"
_EDGE = f"{_NAME}{ARROW}{_NAME}"


def is_edge(text: Column) -> Column:
    """Check whether a string has exactly one arrow and no commas."""
    return text.rlike(rf"\A{_EDGE}\z")


def is_graph(text: Column) -> Column:
    """Check whether a string is a comma-separated list of edges."""
    return text.rlike(rf"\A{_EDGE}(?:,{_EDGE})*+\z")


def parse_edge_endpoints(graph: Column | str) -> Column:
    """Parse a valid graph string into the array [src, dst, src, dst, ...]."""
    return F.split(F.replace(graph, F.lit(ARROW), F.lit(",")), ",")


def itinerary(source: Column | str, stops: Column | str) -> Column:
    """Return a route's cities, including both endpoints, or null if there is no route."""
    return F.concat(F.array(source), stops)


def path_text(source: Column | str, stops: Column | str) -> Column:
    return F.array_join(itinerary(source, stops), ARROW)
