"""DuckDB reference SQL for the role queries, run against views named after the input tables."""

RESOLVED_ROLES = """
    WITH machines AS (
        SELECT DISTINCT instance_id, coalesce(len(associations), 0) AS listed, nullif(associations[1].role, '') AS own,
               if(own IS NULL, string_split(nullif(associations[1].profile.path, ''), '/')[-1], NULL) AS profile_name
        FROM instance_associations)
    SELECT instance_id, coalesce(own, nullif(roles[1].role, '')) AS role, profile_name,
           CASE WHEN listed = 0 THEN 'no_associations' WHEN own IS NOT NULL THEN 'direct'
                WHEN profile_name IS NULL THEN 'no_path' WHEN coalesce(len(roles), 0) = 0 THEN 'no_roles'
                WHEN coalesce(roles[1].role, '') = '' THEN 'empty_role' ELSE 'profile' END AS status
    FROM machines LEFT JOIN instance_profiles USING (profile_name)"""

ROLE_DOCUMENTS = f"""
    SELECT role, count(*) AS instances,
           json_object('role', role, 'instances', json_object(
               'direct', count(*) FILTER (status = 'direct'),
               'profile', count(*) FILTER (status = 'profile')))::VARCHAR AS document
    FROM ({RESOLVED_ROLES}) WHERE role IS NOT NULL GROUP BY role"""
