"""Executor-side filesystem access for archive files."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow.fs import FileSystem


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
