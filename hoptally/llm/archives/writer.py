"""Write pages to WACZ web archives with payload deduplication."""

from __future__ import annotations

import gzip
import json
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from hashlib import sha256
from itertools import chain
from string import punctuation
from urllib.parse import quote
from zipfile import ZipFile

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.llm.archives.storage import locate
from hoptally.llm.archives.warc import REVISIT_PROFILE, format_record
from hoptally.llm.frames import sanitize_text, store, map_partition_rows
from hoptally.operators.joins import lookup_join
from hoptally.sources.filesystem import ensure_folder, count_files

NO_URL = "about:blank"

_WARC_NAME = "data.warc.gz"
_INDEX_PATH = "indexes/index.cdxj"
_URL = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for the archive writer.

    Payloads of at least `min_revisit_bytes` are deduplicated. The writer rolls over to a new archive on
    reaching `max_bytes` or `max_records`.
    """

    min_revisit_bytes: int = 0
    max_bytes: int = 1 << 30
    max_records: int = 100_000
    gzip_level: int = 3
    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def write_archives(
    pages: DataFrame, folder: str, options: ArchiveOptions | None = None
) -> DataFrame:
    """Write one record per `page_id, url, html` row to `folder` and return each archive's `path, records, bytes`.

    Among pages with identical payloads, the one with the largest id becomes the response record and the rest
    become revisit records. Ties are broken by URL, and null ids sort first. Null html is written as an empty
    payload and a null URL as `about:blank`. Whitespace and non-ASCII characters in URLs are percent-encoded.
    Duplicate rows are each written with the same record id. Other columns are ignored, and empty input
    produces no archives.

    The folder must contain no files. Each archive is renamed to its final path only once complete, and a
    retried task overwrites its own archives.
    """
    spark = pages.sparkSession
    options = options or ArchiveOptions()
    folder = ensure_folder(spark, folder)
    if count_files(spark, folder):
        raise FileExistsError(f"{folder} is not empty")

    records = (
        pages.select(
            F.col("page_id").cast("bigint"),
            "url",
            sanitize_text("html").cast("binary").alias("payload"),
        )
        .withColumn("url", F.coalesce(F.make_valid_utf8("url"), F.lit(NO_URL)))
        .withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.length("payload")})
        .withColumn(
            "record_id",
            F.md5(F.concat_ws(" ", "sha1", F.isnull("page_id"), "page_id", "url")),
        )
    )
    dedup_keys = ["sha1", "payload_bytes"]
    responses = (
        records.where(F.col("payload_bytes") >= options.min_revisit_bytes)
        .groupBy(*dedup_keys)
        .agg(
            F.max(F.struct("page_id", "url", "record_id")).alias("response"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    resolved = lookup_join(
        records, store(responses.drop("copies"), "responses"), dedup_keys
    )
    refers_to = F.when(
        F.col("response.record_id") != F.col("record_id"), F.col("response")
    )
    resolved = resolved.withColumns(
        {"response": refers_to, "payload": F.when(refers_to.isNull(), F.col("payload"))}
    )
    write = partial(_write_partition, folder=folder, options=options)
    return store(
        map_partition_rows(
            resolved, write, "path STRING, records BIGINT, bytes BIGINT"
        ),
        "archives",
    )


def _write_partition(
    pages: Iterator[dict], folder: str, options: ArchiveOptions
) -> Iterator[tuple[str, int, int]]:
    filesystem, path = locate(folder)
    for archive_index, first_page in enumerate(pages):
        name = f"pages-{TaskContext.get().partitionId():06d}-{archive_index:04d}.wacz"
        temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            with ZipFile(stream, "w") as archive:
                record_count = _fill_archive(
                    archive, chain([first_page], pages), options
                )
            size = stream.tell()
        filesystem.move(temp_path, f"{path}/{name}")
        yield f"{folder}/{name}", record_count, size


def _fill_archive(
    archive: ZipFile, pages: Iterator[dict], options: ArchiveOptions
) -> int:
    """Write pages until the archive is full or the input is exhausted, and return the record count."""
    captured_at = options.captured_at.astimezone(timezone.utc)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines, checksum, offset = [], sha256(), 0
    with archive.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
        for page in pages:
            headers = _build_warc_headers(page, date)
            record = format_record(
                headers, page["payload_bytes"], page["payload"] or b""
            )
            compressed = gzip.compress(record, options.gzip_level, mtime=0)
            entry = {
                "url": headers["WARC-Target-URI"],
                "mime": "warc/revisit" if page["response"] else "text/html",
                "status": 200,
                "digest": headers["WARC-Payload-Digest"],
                "length": len(compressed),
                "offset": offset,
                "filename": _WARC_NAME,
            }
            index_lines.append(
                f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
            )
            checksum.update(compressed)
            offset += warc.write(compressed)
            if offset >= options.max_bytes or len(index_lines) >= options.max_records:
                break

    index = "".join(sorted(index_lines)).encode()
    archive.writestr(_INDEX_PATH, index)
    members = [
        (f"archive/{_WARC_NAME}", checksum, offset),
        (_INDEX_PATH, sha256(index), len(index)),
    ]
    resources = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": size,
        }
        for path, digest, size in members
    ]
    package = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    archive.writestr("datapackage.json", json.dumps(package))
    return len(index_lines)


def _build_warc_headers(page: dict, date: str) -> dict[str, object]:
    headers = {
        "WARC-Type": "revisit" if page["response"] else "response",
        "WARC-Record-ID": _record_urn(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "WARC-Page-ID": page["page_id"],
    }
    if response := page["response"]:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_urn(response)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(response)
        headers["WARC-Refers-To-Date"] = date
    return headers


def _record_urn(page: dict) -> str:
    return f"<{uuid.UUID(page['record_id'], version=3).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or NO_URL, safe=punctuation)


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, which reverses the host labels so that index entries sort by domain."""
    match = _URL.match(url := url.lower())
    return f"{','.join(reversed(match[1].split('.')))})/{match[2]}" if match else url
