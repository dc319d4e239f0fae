"""DuckDB reference SQL for the network queries' expected results, over views named after the input tables."""

# `valid.age` is 1 for a network's current graph, 2 for the one before it, and so on.
_MESSAGE_CTES = """
    parsed AS (SELECT DISTINCT *, if(json_valid(body), body, 'null')::JSON AS document FROM route_messages),
    decoded AS (
        SELECT message_id, network_id, sent_at,
               if(json_type(document, '$.graph') = 'VARCHAR', document ->> '$.graph', NULL) AS graph,
               string_split(graph, ',') AS pieces,
               list_transform(pieces, lambda piece: string_split(piece, '->')) AS links,
               CASE WHEN json_type(document) != 'OBJECT' THEN 'bad_json'
                    WHEN pieces IS NULL THEN 'no_graph'
                    WHEN len(list_filter(links, lambda link: len(link) != 2)) > 0 THEN 'bad_edge'
                    ELSE 'ok' END AS status
        FROM parsed),
    valid AS (
        SELECT *, row_number() OVER (PARTITION BY network_id ORDER BY sent_at DESC, message_id DESC) AS age
        FROM decoded WHERE status = 'ok')"""


def with_all_pairs(predicate: str) -> str:
    """Build a WITH clause that defines `all_pairs` for the valid messages matching `predicate`."""
    return f"""
    WITH RECURSIVE {_MESSAGE_CTES},
    edges AS (
        SELECT message_id, link[1] AS src, link[2] AS dst
        FROM (SELECT message_id, unnest(links) AS link FROM valid WHERE {predicate})),
    cities AS (SELECT DISTINCT message_id, unnest([src, dst]) AS city FROM edges),
    routes (message_id, source, destination, stops) USING KEY (message_id, source, destination) AS (
        SELECT message_id, city, city, [city] FROM cities
        UNION ALL
        SELECT r.message_id, r.source, e.dst, min(list_append(r.stops, e.dst))
        FROM routes r JOIN edges e ON e.message_id = r.message_id AND e.src = r.destination
        ANTI JOIN recurring.routes k ON k.message_id = r.message_id AND k.source = r.source AND k.destination = e.dst
        GROUP BY ALL),
    all_pairs AS (
        SELECT network_id, a.city AS source, b.city AS destination, coalesce(len(stops) - 1, -1)::INT AS distance,
               array_to_string(stops, '->') AS path, valid.message_id, age
        FROM valid JOIN cities a USING (message_id) JOIN cities b USING (message_id)
        LEFT JOIN routes r ON r.message_id = valid.message_id AND r.source = a.city AND r.destination = b.city)"""


WITH_CURRENT_PAIRS = with_all_pairs("age = 1")

CHECKED_MESSAGES = f"""
    WITH {_MESSAGE_CTES}
    SELECT message_id, decoded.network_id, decoded.status, len(valid.links)::INT AS edges,
           len(list_distinct(flatten(valid.links)))::INT AS cities, coalesce(age = 1, false) AS is_current
    FROM decoded LEFT JOIN valid USING (message_id)"""

PARSED_EDGES = f"""
    WITH {_MESSAGE_CTES}
    SELECT message_id, edge_no::INT AS edge_no, piece, if(len(link) = 2, link[1], NULL) AS src,
           if(len(link) = 2, link[2], NULL) AS dst, if(len(link) = 2, 'ok', 'error') AS status
    FROM (SELECT message_id, unnest(range(len(pieces))) AS edge_no, unnest(pieces) AS piece, unnest(links) AS link
          FROM decoded)"""

ENCODED_MESSAGES = """
    WITH graphs AS (
        SELECT network_id, count(*) AS edges,
               string_agg(source || '->' || destination, ',' ORDER BY source, destination) AS graph
        FROM stored_distances
        WHERE distance = 1 AND NOT regexp_matches(source, ',|->') AND NOT regexp_matches(destination, ',|->')
        GROUP BY network_id)
    SELECT network_id, json_object('graph', graph)::VARCHAR AS body, edges FROM graphs"""

REFRESHED_DISTANCES = f"""
    {WITH_CURRENT_PAIRS}
    SELECT network_id, source, destination, distance FROM all_pairs
    UNION ALL
    SELECT * FROM stored_distances ANTI JOIN valid USING (network_id)"""

SHORTEST_PATHS = f"{WITH_CURRENT_PAIRS} SELECT network_id, source, destination, distance, path FROM all_pairs"

DISTANCE_HISTOGRAM = f"{WITH_CURRENT_PAIRS} SELECT network_id, distance, count(*) AS pairs FROM all_pairs GROUP BY ALL"

CITY_CLOSENESS = f"""
    {WITH_CURRENT_PAIRS}
    SELECT network_id, source AS city, count(*) FILTER (distance > 0) AS reachable, max(distance) AS farthest,
           sum(if(distance > 0, 1 / distance, 0)) AS closeness
    FROM all_pairs GROUP BY ALL"""

CHANGED_DISTANCES = f"""
    {with_all_pairs("age <= 2")}
    SELECT network_id, source, destination, earlier.distance AS old_distance, later.distance AS new_distance
    FROM (FROM all_pairs WHERE age = 2) earlier
    FULL JOIN (FROM all_pairs WHERE age = 1) later USING (network_id, source, destination)
    WHERE old_distance IS DISTINCT FROM new_distance AND network_id IN (SELECT network_id FROM valid WHERE age = 2)"""

AUDIT_COUNTS = f"""
    {WITH_CURRENT_PAIRS}
    SELECT network_id, count(*) FILTER (p.distance = s.distance) AS correct,
           count(p.source || s.source) FILTER (p.distance IS DISTINCT FROM s.distance) AS wrong,
           count(*) FILTER (s.source IS NULL) AS missing, count(*) FILTER (p.source IS NULL) AS stale
    FROM all_pairs p FULL JOIN stored_distances s USING (network_id, source, destination)
    WHERE network_id IN (SELECT network_id FROM valid) GROUP BY ALL"""

REPAIR_CHANGES = f"""
    WITH refreshed AS MATERIALIZED ({REFRESHED_DISTANCES})
    SELECT *, 'put' AS kind FROM (FROM refreshed EXCEPT FROM stored_distances)
    UNION ALL BY NAME
    SELECT network_id, source, destination, 'delete' AS kind
    FROM stored_distances ANTI JOIN refreshed USING (network_id, source, destination)"""
