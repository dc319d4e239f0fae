"""A Parquet catalog table whose updates rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import estimated_bytes
from hoptally.sources.files import overwrite_writer
from hoptally.sources.filesystem import list_child_names, qualify_path
from hoptally.sources.tables import literal_table

MIN_BUCKETS = 8
BUCKET_BYTES = 256 << 20

# The partition column's name ends with the bucket count, so that the table can be recovered from its files alone.
_BUCKET_COLUMN_PREFIX = "bucket_of_"


def table_data_folder(folder: str) -> str:
    """Return the Parquet data path of the table stored under `folder`."""
    return f"{folder}/rows"


@dataclass(frozen=True)
class StoredTable:
    """A catalog table that is hash-partitioned into `buckets` on its first column.

    Updates use Spark's dynamic partition overwrite: a bucket's files are replaced only after the whole
    write succeeds, so a failed write leaves the table unchanged. Concurrent writers and reads during
    a write are not supported.
    """

    spark: SparkSession
    name: str
    folder: str
    buckets: int

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: str,
        start_from: str | None = None,
        buckets: int | None = None,
    ) -> StoredTable:
        """Open or create the table in `folder`. Raise ValueError if `name` is registered at another location.

        A new table is empty, or is initialized from the Parquet files at `start_from`, which are never modified.
        If `buckets` is omitted, the bucket count is derived from the size of those files.
        """
        folder = qualify_path(spark, folder)
        location = table_data_folder(folder)
        is_registered = spark.catalog.tableExists(name)
        if (
            is_registered
            and (registered_location := _get_table_location(spark, name)) != location
        ):
            raise ValueError(
                f"Table {name} is stored at {registered_location}, not at {location}"
            )

        child_names = list_child_names(spark, location)
        bucket_counts = [
            int(child.removeprefix(_BUCKET_COLUMN_PREFIX).partition("=")[0])
            for child in child_names
            if child.startswith(_BUCKET_COLUMN_PREFIX)
        ]
        if bucket_counts or "_SUCCESS" in child_names:
            table = cls(
                spark,
                name,
                folder,
                bucket_counts[0] if bucket_counts else buckets or MIN_BUCKETS,
            )
        else:
            initial_df = (
                spark.read.schema(schema).parquet(start_from)
                if start_from
                else literal_table(spark, [], schema)
            )
            table = cls(
                spark,
                name,
                folder,
                buckets
                or max(MIN_BUCKETS, estimated_bytes(initial_df) // BUCKET_BYTES),
            )
            overwrite_writer(
                table._bucketed(initial_df), [table._bucket_column]
            ).parquet(location)
        if is_registered:
            return cls(
                spark,
                name,
                folder,
                int(spark.table(name).columns[-1].removeprefix(_BUCKET_COLUMN_PREFIX)),
            )
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema}, {table._bucket_column} INT) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({table._bucket_column}) LOCATION :location",
            args={"name": name, "location": location},
        )
        spark.catalog.recoverPartitions(name)
        return table

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(self._bucket_column)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets that `keys` hash to."""
        return self._read_buckets(self._buckets_of(keys))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from the table itself, and return the new contents."""
        return self._overwrite(range(self.buckets), df)

    def replace_keys(
        self, key_cols: Sequence[str], keys: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        """Delete the rows that match `keys` on `key_cols`, insert `updates_df` and return the updated table.

        `keys` must be distinct and cover every key in `updates_df`, and `key_cols` must include the table's
        first column. Columns missing from `updates_df` are set to null.
        """
        affected_buckets = self._buckets_of(keys)
        unchanged_df = lookup_join(
            self._read_buckets(affected_buckets),
            keys.select(*key_cols),
            key_cols,
            "left_anti",
        )
        return (
            self._overwrite(
                affected_buckets,
                unchanged_df.unionByName(updates_df, allowMissingColumns=True),
            )
            if affected_buckets
            else self.read()
        )

    def clear(self) -> DataFrame:
        """Truncate the table, keeping its definition."""
        return self.replace(self.read().limit(0))

    @property
    def _bucket_column(self) -> str:
        return f"{_BUCKET_COLUMN_PREFIX}{self.buckets}"

    def _bucket(self, column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._bucket_column, self._bucket(df[0])).hint(
            "rebalance", self._bucket_column
        )

    def _buckets_of(self, keys: DataFrame) -> list[int]:
        key_field = self.read().schema[0]
        return keys.select(
            F.collect_set(self._bucket(F.col(key_field.name).cast(key_field.dataType)))
        ).first()[0]

    def _read_buckets(self, buckets: list[int]) -> DataFrame:
        partition_filter = (
            f"{self._bucket_column} IN ({', '.join(map(str, buckets))})"
            if buckets
            else "false"
        )
        return (
            self.spark.table(self.name)
            .where(partition_filter)
            .drop(self._bucket_column)
        )

    def _overwrite(self, buckets: Iterable[int], df: DataFrame) -> DataFrame:
        location = table_data_folder(self.folder)
        observation = Observation()
        bucketed_df = self._bucketed(df.to(self.read().schema))
        observed_df = bucketed_df.observe(
            observation, F.collect_set(self._bucket_column).alias("buckets")
        )
        observed_df.write.insertInto(self.name, overwrite=True)
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        stale_partitions = {
            f"{self._bucket_column}={bucket}"
            for bucket in {*buckets} - {*observation.get.get("buckets", ())}
        }
        for partition in stale_partitions.intersection(
            list_child_names(self.spark, location)
        ):
            overwrite_writer(literal_table(self.spark, [], self.read().schema)).parquet(
                f"{location}/{partition}"
            )
        self.spark.catalog.refreshTable(self.name)
        return self.read()


def _get_table_location(spark: SparkSession, name: str) -> str:
    details_df = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": name})
    return qualify_path(
        spark, details_df.where("col_name = 'Location'").first().data_type
    )
