import gzip
import io
import json
import zipfile
from base64 import b32encode
from hashlib import sha1, sha256

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from hoptally.llm.archives.reader import read_index, read_records, resolve_revisits
from hoptally.llm.archives.warc import CorruptArchive, format_record
from hoptally.llm.archives.writer import ArchiveOptions, write_archives
from hoptally.llm.archives.zip_directory import list_members
from hoptally.sources.tables import literal_table
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import to_multiset


def pages(spark, rows):
    return literal_table(spark, rows, "page_id BIGINT, url STRING, html STRING")


def write_third_party_archive(path, payloads, index_name, digest=None):
    """Write an archive as third-party tools do, with uncompressed WARC records and a deflated or gzipped index."""
    warc, index_lines = b"", ["!meta 0 {}\n"]
    for i, payload in enumerate(payloads):
        headers = {
            "WARC-Type": "response",
            "warc-target-uri": f"http://x/{i}",
            "WARC-Payload-Digest": digest,
        }
        record = format_record(headers, len(payload), payload)
        entry = {
            "url": f"http://x/{i}",
            "offset": str(len(warc)),
            "length": len(record),
            "filename": "a.warc",
        }
        index_lines.append(f"x)/{i} 2024 {json.dumps(entry)}\n")
        warc += record
    index = "".join(index_lines).encode()
    index = gzip.compress(index) if index_name.endswith(".gz") else index
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(index_name, index, zipfile.ZIP_DEFLATED)
        archive.writestr("archive/a.warc", warc)


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10], ids=["zip", "zip64"])
def test_list_members_reads_central_directory(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"first": b"PK\5\6" * 50, "café": b"tiny", "empty": b""}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\5\6 is what the directory's end looks like"
        for name, content in contents.items():
            archive.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\6\6" in data) == (zip64_from == 10)
    assert {
        m.name: data[m.offset : m.offset + m.size]
        for m in list_members(pa.BufferReader(data))
    } == contents
    for corrupt_data in (b"", data[:-50], data[30:]):
        with pytest.raises((CorruptArchive, OSError)):
            list(list_members(pa.BufferReader(corrupt_data)))


def test_archive_round_trip_preserves_pages(spark, tmp_path, without_broadcast):
    warc_like = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = generate_text(500_000, "long")
    rows = [
        (1, "http://a/1", warc_like),
        (3, "http://a/3", warc_like),
        (None, "http://a/", warc_like),
        (4, None, long_html),
    ]
    rows += [
        (5, "http://a/ é\r\nX: y", None),
        (6, "http://a/6", ""),
        (6, "http://a/6", ""),
        (6, "http://a/5", ""),
    ]
    folder = str(tmp_path / "web archives")
    written_df = write_archives(
        with_clashing_columns(pages(spark, rows), "payload", "sha1", "response"), folder
    )
    assert sum(row.records for row in written_df.collect()) == len(rows)

    records = resolve_revisits(read_records(read_index(spark, folder))).collect()
    assert to_multiset(
        (r.page_id, r.url, r.payload.decode(), r.record_type, r.refers_to)
        for r in records
    ) == to_multiset(
        [
            (1, "http://a/1", warc_like, "revisit", 3),
            (3, "http://a/3", warc_like, "response", None),
            (None, "http://a/", warc_like, "revisit", 3),
            (4, "about:blank", long_html, "response", None),
            (5, "http://a/%20%C3%A9%0D%0AX:%20y", "", "revisit", 6),
            *[(6, "http://a/6", "", "response", None)] * 2,
            (6, "http://a/5", "", "revisit", 6),
        ]
    )
    assert all(
        r.payload_digest == b32encode(sha1(r.payload).digest()).decode()
        for r in records
    )
    assert all(r.payload_bytes == len(r.payload) and r.captured_at for r in records)
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), folder)


def test_archives_roll_over_and_are_valid_packages(spark, tmp_path):
    rows = [
        (n, f"http://www.example.org/{9 - n}", "tiny" if n < 3 else "a bit longer")
        for n in range(7)
    ]
    write_archives(
        pages(spark, rows).coalesce(1),
        str(tmp_path),
        ArchiveOptions(min_revisit_bytes=5, max_records=3),
    )
    assert len(list(tmp_path.iterdir())) == 3
    for path in tmp_path.iterdir():
        with zipfile.ZipFile(path) as archive:
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{sha256(archive.read(resource['path'])).hexdigest()}"
                )
            index = archive.read("indexes/index.cdxj").splitlines()
            assert index == sorted(index) and index[0].startswith(b"org,example)/")
            assert gzip.decompress(archive.read("archive/data.warc.gz")).count(
                b"WARC/1.1\r\n"
            ) == len(index)
    records = read_records(read_index(spark, str(tmp_path)))
    assert sorted(
        row.page_id for row in records.where("record_type = 'revisit'").collect()
    ) == [3, 4, 5]


def test_reads_selected_records_from_third_party_archives(spark, tmp_path):
    write_third_party_archive(
        tmp_path / "one.zip", [b"a", b"b", b"c"], "indexes/index.cdx"
    )
    write_third_party_archive(
        tmp_path / "two.wacz", [b"d", b"e"], "indexes/index.cdx.gz"
    )
    index_df = read_index(spark, str(tmp_path)).where("url = 'http://x/1'")
    assert to_multiset(read_records(index_df).select("url", "payload")) == to_multiset(
        [("http://x/1", b"b"), ("http://x/1", b"e")]
    )


def test_digest_mismatch_raises_error_with_file_name(spark, tmp_path):
    # The digest is intentionally incorrect.
    write_third_party_archive(
        tmp_path / "bad.wacz", [b"a"], "indexes/index.cdxj", digest=f"sha1:{'A' * 32}"
    )
    with pytest.raises(PythonException, match="bad.wacz.*does not match its digest"):
        read_records(read_index(spark, str(tmp_path))).collect()
