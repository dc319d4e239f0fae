from hoptally.plans.roles.queries import resolve_instance_roles
from hoptally.plans.roles.resolve import export_role_usage
from tests.support import read_part_files


def test_each_instance_has_resolved_role_or_failure_reason(spark, odd_tables):
    assert sorted(resolve_instance_roles(spark, odd_tables).collect()) == [
        (1, 'own "role"', None, "direct"),
        (2, "reader", "full", "profile"),
        (3, "reader", "full", "profile"),
        (4, None, None, "no_associations"),
        (5, None, None, "no_associations"),
        (6, None, None, "no_path"),
        (7, None, None, "no_path"),
        (8, None, "", "no_roles"),
        (9, None, "unknown", "no_roles"),
        (10, None, "none", "no_roles"),
        (11, None, "blank", "empty_role"),
        (12, "reader", None, "direct"),
    ]


def test_role_usage_is_exported_as_json_lines(spark, odd_tables, tmp_path):
    export_role_usage(resolve_instance_roles(spark, odd_tables), str(tmp_path))
    assert sorted(read_part_files(tmp_path).splitlines()) == [
        r'{"role":"own \"role\"","instances":{"direct":1,"profile":0}}',
        '{"role":"reader","instances":{"direct":1,"profile":2}}',
    ]
