"""DuckDB reference SQL for the route graph queries, run against views named after the input tables."""

_GRAPH_CTES = """
    edges AS (SELECT DISTINCT src, dst FROM route_links WHERE src IS NOT NULL AND dst IS NOT NULL),
    cities AS (SELECT DISTINCT unnest([src, dst]) AS city FROM edges),
    degrees AS (
        SELECT city, (SELECT count(*) FROM edges WHERE src = city AND dst != city) AS out_degree,
               (SELECT count(*) FROM edges WHERE dst = city AND src != city) AS in_degree
        FROM cities)"""


def with_routes_from(sources_sql: str) -> str:
    """Build a WITH clause defining `routes`, the shortest paths from each city selected by `sources_sql`."""
    return f"""
    WITH RECURSIVE {_GRAPH_CTES},
    sources (source) AS ({sources_sql}),
    routes (source, destination, hops, stops) USING KEY (source, destination) AS (
        SELECT source, source, 0, [source] FROM sources WHERE source IS NOT NULL
        UNION ALL
        SELECT r.source, dst, r.hops + 1, min(list_append(r.stops, dst))
        FROM routes r JOIN edges ON src = r.destination
        ANTI JOIN recurring.routes k ON k.source = r.source AND k.destination = dst
        GROUP BY ALL)"""


def _top_hubs_sql(hub_count: int) -> str:
    return f"SELECT city FROM degrees ORDER BY out_degree DESC, city LIMIT {hub_count}"


_WITH_TRIP_ROUTES = with_routes_from("SELECT DISTINCT source FROM trip_requests")
_TRIP_DISTANCE_EXPR = (
    "if(source IS NULL OR destination IS NULL, NULL, coalesce(hops, -1)) AS distance"
)
_BUSIEST_CITIES = """
    SELECT city FROM order_sheet WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 100"""

NEIGHBOR_LISTS = """
    SELECT src, string_agg(dst, ',' ORDER BY link_id) AS neighbors, count(*) AS links
    FROM route_links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src"""

CITY_DEGREES = f"WITH {_GRAPH_CTES} SELECT * FROM degrees"

SECOND_NEIGHBORS = f"""
    {_WITH_TRIP_ROUTES}
    SELECT source, destination, count(*) AS routes, min(a.dst) AS via
    FROM routes JOIN edges a ON a.src = source JOIN edges b ON b.src = a.dst AND b.dst = destination
    WHERE hops = 2 GROUP BY ALL"""

TRIP_DISTANCES = f"""
    {_WITH_TRIP_ROUTES}
    SELECT trip_id, source, destination, {_TRIP_DISTANCE_EXPR}
    FROM trip_requests LEFT JOIN routes USING (source, destination)"""

TRIP_PATHS = f"""
    {_WITH_TRIP_ROUTES}
    SELECT trip_id, {_TRIP_DISTANCE_EXPR}, array_to_string(stops, '->') AS path
    FROM trip_requests LEFT JOIN routes USING (source, destination)"""

LINK_LOAD = f"""
    {_WITH_TRIP_ROUTES}
    SELECT src, dst, count(*) AS trips
    FROM (SELECT unnest(stops[:-2]) AS src, unnest(stops[2:]) AS dst
          FROM trip_requests JOIN routes USING (source, destination))
    GROUP BY ALL"""

BUSIEST_CITY_MATRIX = f"""
    {with_routes_from(_BUSIEST_CITIES)}
    SELECT source, destination, {_TRIP_DISTANCE_EXPR}
    FROM (SELECT source, unnest(list(source) OVER ()) AS destination FROM sources)
    LEFT JOIN routes USING (source, destination)"""

NEAREST_HUBS = f"""
    {with_routes_from(_top_hubs_sql(10))}
    SELECT city, first(source ORDER BY hops, source) AS hub, coalesce(min(hops), -1) AS distance
    FROM cities LEFT JOIN routes ON destination = city GROUP BY city"""

ORDERS_BY_HUB_DISTANCE = f"""
    {with_routes_from(_top_hubs_sql(1))}
    SELECT if(city IS NULL, NULL, coalesce(hops, -1)) AS distance, count(*) AS orders, count(DISTINCT city) AS cities
    FROM order_sheet LEFT JOIN routes ON destination = city GROUP BY ALL"""

WEAK_COMPONENTS = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    smallest (city, component) USING KEY (city) AS (
        SELECT city, city FROM cities
        UNION ALL
        SELECT dst, min(s.component)
        FROM smallest s JOIN (FROM edges UNION SELECT dst, src FROM edges) ON src = s.city
        JOIN recurring.smallest k ON k.city = dst AND s.component < k.component
        GROUP BY dst)
    SELECT city, component, count(*) OVER (PARTITION BY component) AS size FROM smallest"""

STRONG_COMPONENTS = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    reaches (city, other) AS (
        SELECT city, city FROM cities UNION SELECT city, dst FROM reaches JOIN edges ON src = other)
    SELECT a.city, min(a.other) AS component, count(*) OVER (PARTITION BY min(a.other)) AS size
    FROM reaches a JOIN reaches b ON b.city = a.other AND b.other = a.city GROUP BY a.city"""

NEIGHBOR_SEGMENTS = """
    SELECT src, link_id >> 20 AS segment, string_agg(dst, ',' ORDER BY link_id) AS neighbors, count(*) AS links
    FROM route_links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL"""
