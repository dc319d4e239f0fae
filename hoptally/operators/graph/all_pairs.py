"""All-pairs shortest paths for many graphs, each stored in a single row.

Each graph fits in a task, but its V^2 distances may not. A work unit is therefore one graph plus a
block of its sources. Spark distributes the units evenly across tasks, and each task streams its output
one BFS level at a time. The pairs are generated without a join and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.operators.graph.edges import NO_ROUTE
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import materialize_summary, task_count

# Work is measured as sources times edge endpoints, which bounds both the time and the memory of a search.
WORK_PER_UNIT = 1 << 16
WORK_PER_SEARCH = 1 << 21
# Each work unit contains a copy of its graph, so cap the number of units to limit replication.
MAX_UNITS_PER_GRAPH = 8


def all_pairs_distances(
    graphs: DataFrame,
    keys: Sequence[str],
    with_stops: bool = False,
    hubs: Sequence[str] = (),
) -> DataFrame:
    """Compute the minimum directed hop count between the cities of each graph, or NO_ROUTE if unreachable.

    `graphs` has the `keys` and `ends`, an array of the form [src, dst, src, dst, ...]. Optional `sources`
    and `targets` arrays filter the result; names missing from the graph are ignored. An optional `pairs`
    array of `source, destination` structs filters it further to those pairs and to paths that start
    or end at one of the `hubs`. The result has the keys, `source`, `destination`, `distance` and, if
    `with_stops` is set, `stops`: the cities after the source on the lexicographically smallest shortest path.
    """
    sources = (
        F.array_intersect("sources", "ends")
        if "sources" in graphs.columns
        else F.array_distinct("ends")
    )
    sources_per_unit = f"greatest(size(sources) DIV {MAX_UNITS_PER_GRAPH} + 1, {WORK_PER_UNIT} DIV (size(ends) + 1))"
    sources_per_unit = F.expr(sources_per_unit).cast("int")
    units = (
        # Sort so that the split into units is deterministic across task retries.
        graphs.withColumn("sources", F.sort_array(sources))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("sources") + 1, sources_per_unit)),
        )
        .withColumn("sources", F.slice("sources", F.col("start"), sources_per_unit))
        .where("size(sources) > 0")
        .repartition(task_count(graphs.sparkSession), *keys, "start")
        .select(
            *keys,
            "ends",
            "sources",
            *(name for name in ("targets", "pairs") if name in graphs.columns),
        )
    )
    schema = f"{units.select(*keys).schema.toDDL()}, source STRING, destination STRING, distance INT"
    if with_stops:
        schema += ", stops ARRAY<STRING>"
    return units.mapInArrow(
        partial(_search_units, keys=list(keys), with_stops=with_stops, hubs=list(hubs)),
        schema,
    )


def batch_request_pairs(
    requests: DataFrame, key: str, max_requests: int, batch_size: int, dealer: Column
) -> DataFrame:
    """Collect each `key`'s distinct `source, destination` requests (at most `max_requests`) into `pairs` arrays.

    A key with more than `batch_size` requests is hash-bucketed into one row per `batch_size` requests.
    Requests with the same `dealer` value go to the same bucket.
    """
    bucket_counts = (
        requests.groupBy(key)
        .agg(F.ceil(F.count("*") / batch_size).alias("shares"))
        .where("shares > 1")
    )
    bucket_counts = materialize_summary(
        bucket_counts.limit(0) if max_requests <= batch_size else bucket_counts,
        "shares",
    )
    by_bucket = lookup_join(requests, bucket_counts, [key]).groupBy(
        key, F.pmod(F.hash(dealer), F.col("shares"))
    )
    return by_bucket.agg(
        F.collect_list(F.struct("source", "destination")).alias("pairs")
    ).select(key, "pairs")


def _search_units(
    batches: Iterable[pa.RecordBatch],
    keys: list[str],
    with_stops: bool,
    hubs: list[str],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        num_ends, num_sources = (
            pc.list_value_length(batch[name]).to_numpy().astype(np.int64)
            for name in ("ends", "sources")
        )
        for unit_slice in _batch_slices(num_ends * num_sources):
            search = _MultiSourceBFS(batch[unit_slice], keys, with_stops, hubs)
            for source_slice in _batch_slices(
                np.repeat(num_ends[unit_slice], num_sources[unit_slice])
            ):
                yield from search.levels(search.sources[source_slice])


def _batch_slices(costs: np.ndarray) -> list[slice]:
    _, starts, sizes = np.unique(
        np.cumsum(costs) // WORK_PER_SEARCH, return_index=True, return_counts=True
    )
    return [
        slice(start, start + size)
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def _concat_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the [start, stop) ranges and return each value's range index, along with the values."""
    lengths = stops - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (stops - np.cumsum(lengths))[range_idx],
    )


class _MultiSourceBFS:
    """Breadth-first search from many sources across several work units, treated as one disconnected graph.

    Cities are indexed by unit, then name. A cell is a (source, city) pair within one unit.
    """

    def __init__(
        self, units: pa.RecordBatch, keys: list[str], with_stops: bool, hubs: list[str]
    ) -> None:
        self.keys = units.select(keys)
        self.with_stops = with_stops
        self.names = pc.unique(units["ends"].flatten()).sort()
        self.codes, endpoints = np.unique(
            self._encode(units["ends"]), return_inverse=True
        )
        self.unit_of, self.name_of = np.divmod(self.codes, len(self.names))
        self.first_city = np.searchsorted(self.unit_of, np.arange(units.num_rows + 1))

        # Build CSR adjacency lists, with each city's outgoing edges sorted by destination name.
        num_cities = len(self.codes)
        src, self.link_target = np.divmod(
            np.sort(endpoints[0::2] * num_cities + endpoints[1::2]), num_cities
        )
        self.first_link = np.searchsorted(src, np.arange(num_cities + 1))

        self.sources = self._number(units["sources"])
        self.is_target = np.ones(num_cities, bool)
        self.pairs = None
        if "targets" in units.column_names:
            self.is_target = np.isin(self.codes, self._encode(units["targets"]))
        if "pairs" in units.column_names:
            pair_src, pair_dst = (
                self._number(units["pairs"], field)
                for field in ("source", "destination")
            )
            self.pairs = (pair_src * num_cities + pair_dst)[
                (pair_src >= 0) & (pair_dst >= 0)
            ]
            is_hub = pc.is_in(self.names, pa.array(hubs, self.names.type))
            self.is_hub = is_hub.to_numpy(zero_copy_only=False)[self.name_of]

    def levels(self, sources: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the requested pairs for `sources` in order of increasing distance, then the unreachable pairs."""
        units = self.unit_of[sources]
        source_idx, cell_city = _concat_ranges(
            self.first_city[units], self.first_city[units + 1]
        )
        cell_source = sources[source_idx]
        is_requested = self.is_target[cell_city]
        if self.pairs is not None:
            non_hub = np.flatnonzero(
                is_requested & ~self.is_hub[cell_source] & ~self.is_hub[cell_city]
            )
            is_requested[non_hub] = np.isin(
                cell_source[non_hub] * len(self.codes) + cell_city[non_hub], self.pairs
            )

        unvisited = np.ones(len(cell_city), dtype=bool)
        num_remaining = np.count_nonzero(is_requested)
        frontier = np.flatnonzero(cell_city == cell_source)
        distance = 0
        stops = np.empty((len(frontier), 0), dtype=np.int64)
        while len(frontier) and num_remaining:
            unvisited[frontier] = False
            if len(found := frontier[is_requested[frontier]]):
                num_remaining -= len(found)
                yield self._rows(
                    cell_source[found],
                    cell_city[found],
                    distance,
                    stops[is_requested[frontier]],
                )
            frontier_city = cell_city[frontier]
            parent, edge_idx = _concat_ranges(
                self.first_link[frontier_city], self.first_link[frontier_city + 1]
            )
            next_cells = (
                frontier[parent] + self.link_target[edge_idx] - frontier_city[parent]
            )
            new_idx = np.flatnonzero(unvisited[next_cells])
            # The frontier is sorted by path, so the first path to reach a cell is the lexicographically smallest.
            first_idx = new_idx[
                np.sort(np.unique(next_cells[new_idx], return_index=True)[1])
            ]
            frontier = next_cells[first_idx]
            distance = distance + 1
            stops = stops[parent[first_idx]]
            if self.with_stops:
                stops = np.column_stack([stops, cell_city[frontier]])
        if num_remaining:
            yield self._rows(
                cell_source[unvisited & is_requested],
                cell_city[unvisited & is_requested],
                NO_ROUTE,
                None,
            )

    def _encode(self, lists: pa.ListArray, field: str | None = None) -> np.ndarray:
        """Encode each name in the per-unit `lists` as a (unit, name) integer code, or -1 if no unit contains it."""
        name_idx = pc.index_in(
            lists.flatten().field(field) if field else lists.flatten(), self.names
        )
        return (
            pc.add(
                pc.multiply(pc.list_parent_indices(lists), len(self.names)), name_idx
            )
            .fill_null(-1)
            .to_numpy()
        )

    def _number(self, lists: pa.ListArray, field: str | None = None) -> np.ndarray:
        """Return the index of each named city, or -1 if it is missing from its unit."""
        codes = self._encode(lists, field)
        indices = np.searchsorted(self.codes, codes).clip(max=len(self.codes) - 1)
        return np.where(self.codes[indices] == codes, indices, -1)

    def _name(self, cities: np.ndarray) -> pa.Array:
        return self.names.take(self.name_of[cities])

    def _rows(
        self,
        sources: np.ndarray,
        cities: np.ndarray,
        distance: int,
        stops: np.ndarray | None,
    ) -> pa.RecordBatch:
        batch = (
            self.keys.take(self.unit_of[cities])
            .append_column("source", self._name(sources))
            .append_column("destination", self._name(cities))
            .append_column("distance", np.full(len(cities), distance, np.int32))
        )
        if not self.with_stops:
            return batch
        if stops is None:
            return batch.append_column(
                "stops", pa.nulls(len(cities), pa.list_(self.names.type))
            )
        offsets = np.arange(len(cities) + 1, dtype=np.int32) * distance
        return batch.append_column(
            "stops", pa.ListArray.from_arrays(offsets, self._name(stops.ravel()))
        )
