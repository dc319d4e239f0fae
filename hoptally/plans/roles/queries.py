"""Role jobs that read a directory of input tables and write output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.plans.roles.resolve import export_role_usage, resolve_roles
from hoptally.sources.scratch import scratch_folder
from hoptally.sources.tables import load_table


def resolve_instance_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's role, or the reason it could not be resolved."""
    instances = load_table(spark, data_dir, "instance_associations")
    return resolve_roles(instances, load_table(spark, data_dir, "instance_profiles"))


def role_usage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested JSON record per role with its instance counts."""
    return export_role_usage(
        resolve_instance_roles(spark, data_dir), scratch_folder(spark, "role-documents")
    )
