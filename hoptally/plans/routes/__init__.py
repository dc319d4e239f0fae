"""Routes: pathfinding and structural analysis on a single large graph of links between cities."""
