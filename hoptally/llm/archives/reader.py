"""Read records from ZIP-packaged archives using byte-range reads, without extracting the archives."""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

from pyarrow import NativeFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptally.llm.archives.storage import locate
from hoptally.llm.archives.warc import CorruptArchive, parse_record, payload_digest
from hoptally.llm.archives.zip_directory import (
    DEFLATED,
    STORED,
    ZipMember,
    list_members,
)
from hoptally.llm.frames import store, map_partition_rows
from hoptally.operators.joins import lookup_join
from hoptally.operators.partitioning import task_count

# Archives are distributed across tasks in splits of SPLIT_BYTES. Records that start in the same
# RANGE_BYTES block are fetched in a single read.
SPLIT_BYTES = 8 << 20
RANGE_BYTES = 1 << 20

_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_SCHEMA = (
    "record_id STRING, record_type STRING, page_id STRING, url STRING, captured_at STRING, refers_to_record STRING, "
    "payload_digest STRING, payload_bytes BIGINT, payload BINARY"
)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return `url, path, offset, length` for every indexed record in the .wacz and .zip files in `folder`.

    Only ZIP directories and indexes are read. Filter the result to fetch a subset of records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(folder)
    )
    return map_partition_rows(
        files.select("path"),
        _list_records,
        "url STRING, path STRING, offset BIGINT, length BIGINT",
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records referenced by `read_index` rows, distributing even a single large archive across all tasks.

    The columns are `record_id, record_type, page_id, url, captured_at, refers_to_record, payload_digest` (base32
    SHA-1), `payload_bytes` and `payload`. The last two are null for revisit records. A corrupt record or a
    payload digest mismatch fails the job with an error that names the file.
    """
    splits = index_df.select("path", "offset", "length").repartition(
        task_count(index_df.sparkSession), "path", F.expr(f"offset DIV {SPLIT_BYTES}")
    )
    records = map_partition_rows(
        splits.sortWithinPartitions("path", "offset"), _fetch_records, _RECORD_SCHEMA
    )
    return records.withColumns(
        {
            "page_id": F.col("page_id").try_cast("bigint"),
            "captured_at": F.col("captured_at").try_cast("timestamp"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit record to the response it references.

    The revisit inherits the response's page id as `refers_to`, its `payload_bytes` and, if present, its `payload`.
    These columns stay null if the response is not in `records`.
    """
    records, is_revisit = store(records, "records"), F.col("record_type").eqNullSafe(
        "revisit"
    )
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop(*payload_cols)
    responses = non_revisits.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    resolved_df = lookup_join(
        revisits, responses.dropDuplicates(["refers_to_record"]), ["refers_to_record"]
    )
    return non_revisits.unionByName(resolved_df, allowMissingColumns=True)


@contextmanager
def _open(uri: str) -> Iterator[NativeFile]:
    filesystem, path = locate(uri)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise CorruptArchive(f"{uri}: {error}") from error


def _list_records(files: Iterable[dict]) -> Iterator[tuple[str, str, int, int]]:
    for path in map(itemgetter("path"), files):
        with _open(path) as file:
            members = list(list_members(file))
            indexes = [
                member for member in members if _INDEX_NAME.fullmatch(member.name)
            ]
            if not indexes:
                raise CorruptArchive("there is no CDXJ index")
            stored_members = {
                member.name.removeprefix("archive/"): member
                for member in members
                if member.method == STORED
            }
            for line in (
                line for index in indexes for line in _read_member_lines(file, index)
            ):
                if line.strip() and not line.startswith(b"!"):
                    entry = json.loads(line.split(b" ", 2)[-1])
                    warc, offset, length = (
                        stored_members.get(entry["filename"]),
                        int(entry["offset"]),
                        int(entry["length"]),
                    )
                    if warc is None or not 0 <= offset < offset + length <= warc.size:
                        raise CorruptArchive(f"no stored member holds {entry}")
                    yield entry.get("url"), path, warc.offset + offset, length


class _InflateStream(io.RawIOBase):
    """A readable stream that decompresses a deflated ZIP member."""

    def __init__(self, compressed: NativeFile) -> None:
        self._packed = compressed
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                RANGE_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data and not self._inflater.eof:
                raise CorruptArchive("a deflated member ends early")
        buffer[: len(data)] = data
        return len(data)


def _read_member_lines(file: NativeFile, member: ZipMember) -> Iterable[bytes]:
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchive(
            f"{member.name} is packed by unknown method {member.method}"
        )
    raw_stream = file.get_stream(member.offset, member.size)
    stream = io.BufferedReader(
        _InflateStream(raw_stream) if member.method == DEFLATED else raw_stream,
        RANGE_BYTES,
    )
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if member.name.endswith(".gz")
        else stream
    )


def _fetch_records(entries: Iterable[dict]) -> Iterator[tuple]:
    for path, file_entries in groupby(entries, itemgetter("path")):
        with _open(path) as file:
            for _, range_entries in groupby(
                file_entries, lambda entry: entry["offset"] // RANGE_BYTES
            ):
                spans = [
                    (entry["offset"], entry["offset"] + entry["length"])
                    for entry in range_entries
                ]
                base_offset = spans[0][0]
                data = file.read_at(
                    max(end for _, end in spans) - base_offset, base_offset
                )
                yield from (
                    _record_to_row(data[start - base_offset : end - base_offset])
                    for start, end in spans
                )


def _record_to_row(record: bytes) -> tuple:
    headers, payload = parse_record(
        gzip.decompress(record) if record.startswith(_GZIP_MAGIC) else record
    )
    algorithm, _, header_digest = headers.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        header_digest.upper()
        if algorithm == "sha1" and len(header_digest) == 32
        else None
    )
    if headers.get("warc-type") == "revisit":
        payload_fields = expected_digest, None, None
    else:
        payload_fields = payload_digest(payload), len(payload), payload
        if expected_digest not in (None, payload_fields[0]):
            raise CorruptArchive(
                f"the payload of {headers.get('warc-record-id')} does not match its digest"
            )
    header_names = ("record-id", "type", "page-id", "target-uri", "date", "refers-to")
    return *(headers.get(f"warc-{name}") for name in header_names), *payload_fields
