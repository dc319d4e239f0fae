"""DuckDB reference queries for the distance table changes, run against views named after the input tables."""


def apply_changes_sql(kinds: str) -> str:
    """Build a query for the stored table after applying changes of the given `kinds`, including `change_id`."""
    return f"""
    SELECT network_id, source, destination, distance, change_id
    FROM (FROM distance_changes WHERE kind IN ({kinds}) UNION ALL BY NAME FROM stored_distances)
    QUALIFY kind IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
        PARTITION BY network_id, source, destination ORDER BY changed_at DESC NULLS LAST, change_id DESC)"""


AFTER_PUTS = apply_changes_sql("'put'")

AFTER_DELETES = (
    f"""SELECT * EXCLUDE (change_id) FROM ({apply_changes_sql("'delete'")})"""
)

AFTER_ALL_CHANGES = (
    f"""SELECT * EXCLUDE (change_id) FROM ({apply_changes_sql("'put', 'delete'")})"""
)
