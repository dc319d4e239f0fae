"""Instance role resolution. Only the first element of each array in a record is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import empty_as_null
from hoptally.operators.joins import lookup_join
from hoptally.sources.scratch import materialize
from hoptally.sources.text_files import write_lines


def resolve_roles(instances: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolve each instance's `role`, using its direct role or falling back to its profile's role.

    The profile is looked up by the last segment of the profile path.
    `status` is 'direct' or 'profile' on success, otherwise the failure reason: 'no_associations',
    'no_path', 'no_roles' (the profile is unknown or has no roles) or 'empty_role'.
    """
    first_association = F.get("associations", 0)
    direct_role = empty_as_null(first_association["role"])
    profile_name = F.substring_index(
        empty_as_null(first_association["profile"]["path"]), "/", -1
    )
    flattened_instances = instances.select(
        "instance_id",
        (F.array_size("associations") > 0).eqNullSafe(True).alias("is_associated"),
        direct_role.alias("own_role"),
        F.when(direct_role.isNull(), profile_name).alias("profile_name"),
    ).distinct()
    profile_roles = profiles.where(F.array_size("roles") > 0).select(
        "profile_name",
        F.coalesce(F.get("roles", 0)["role"], F.lit("")).alias("profile_role"),
    )
    status = (
        F.when(~F.col("is_associated"), "no_associations")
        .when(F.col("own_role").isNotNull(), "direct")
        .when(F.col("profile_name").isNull(), "no_path")
        .when(F.col("profile_role").isNull(), "no_roles")
        .when(F.col("profile_role") == "", "empty_role")
        .otherwise("profile")
    )
    role = F.coalesce("own_role", empty_as_null(F.col("profile_role")))
    joined = lookup_join(flattened_instances, profile_roles, ["profile_name"])
    return joined.select(
        "instance_id", role.alias("role"), "profile_name", status.alias("status")
    )


def export_role_usage(resolved_roles: DataFrame, output_path: str) -> DataFrame:
    """Write one JSON line per role with its direct and profile-based instance counts, and return the rows."""
    instance_counts = F.struct(
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in ("direct", "profile")
        )
    )
    usage = (
        resolved_roles.where("role IS NOT NULL")
        .groupBy("role")
        .agg(
            F.count("*").alias("instances"),
            F.to_json(F.struct("role", instance_counts.alias("instances"))).alias(
                "document"
            ),
        )
    )
    usage = materialize(usage, "role-usage")
    write_lines(usage, "document", output_path)
    return usage
