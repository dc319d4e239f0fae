"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from hoptally.session import is_local
from hoptally.sources.filesystem import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="hoptally-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a local session may fall back to a temporary one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file:{_local_folder().name}"


def scratch_name(label: str) -> str:
    """Generate a unique table or folder name."""
    return f"{label}_{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    folder = f"{shared_folder(spark)}/{scratch_name(label)}"
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Consume their results inside the block."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            filesystem, path = hadoop_path(spark, folder)
            filesystem.delete(path, True)


class ScratchTable:
    """A temporary Parquet table that is written in one or more parts and read back in a single scan."""

    def __init__(self, label: str) -> None:
        self.label = label
        self.parts: list[str] = []
        self._reader: DataFrameReader | None = None

    def add(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new part and return a DataFrame that reads only that part."""
        self.parts.append(scratch_folder(df.sparkSession, self.label))
        df.write.parquet(self.parts[-1])
        self._reader = df.sparkSession.read.schema(df.schema)
        return self._reader.parquet(self.parts[-1])

    def read(self) -> DataFrame:
        return self._reader.parquet(*self.parts)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of `df` by writing it to scratch space and reading it back.

    Unlike `checkpoint()`, Parquet gives downstream steps column pruning and a measured size, so the
    planner's estimates do not compound from one iteration to the next.
    """
    return ScratchTable(label).add(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Partitions lost by an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
