"""Algorithms on directed, unweighted graphs of cities, given as `src, dst` edge tables.

- `edges`: cleaning, degrees and hubs.
- `all_pairs`: breadth-first search within many graphs, each of which fits in a row.
- `propagation`: join-based breadth-first search for a graph of any size.
- `relaxation`: a single search over a graph of any size, advancing as many hops per pass as task-local data allows.
- `contraction` and `regions`: partitioning a large graph into subgraphs that fit in a row, plus the remainder.
- `legs`: shortest paths within regions, with the search algorithm chosen by region size.
- `routing`, `components` and `reach`: high-level queries for jobs, built on the modules above.
"""
