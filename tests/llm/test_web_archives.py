"""Test web archive round trips and third-party compatibility. All pages and URLs are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries, warc
from forecourt.llm.web_archives import (
    list_archives,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from forecourt.llm.zip_directory import BadArchiveError, read_directory
from forecourt.plans.sql import equivalent_sql
from forecourt.session import settings
from forecourt.sources.inputs import inline_table
from tests.helpers import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_extra_columns

SCHEMA = "page_id long, url string, html string"
CONTENT = {
    "empty": b"",
    "é/stored": b"PK\x05\x06" * 50,
    "packed": random_text(400_000).encode(),
}


def make_zip(
    members: dict[str, bytes], comment: bytes = b"", packed: tuple = ("packed",)
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            compression = zipfile.ZIP_DEFLATED if name in packed else zipfile.ZIP_STORED
            archive.writestr(name, content, compression)
    return buffer.getvalue()


def read_zip(data: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(data)
    return {
        name: b"".join(member.chunks(file))
        for name, member in read_directory(file).items()
    }


def make_external_record(record_type: str, content_type: str, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n {record_type}\r\nContent-Type: {content_type}\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + bytes(40), b"x" * 65_535])
def test_central_directory_locates_every_member(monkeypatch, zip64, comment):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data = make_zip(CONTENT, comment)
    assert (b"PK\x06\x06" in data) == zip64
    assert read_zip(data) == CONTENT
    assert read_zip(make_zip({}, comment)) == {}


def test_corrupt_data_raises_bad_archive_error():
    data = make_zip({"a": b"hello"})
    for corrupt_data in (
        b"",
        b"PK",
        data[:-9],
        data[40:],
        data.replace(b"hello", b"jello"),
    ):
        with pytest.raises(BadArchiveError):
            read_zip(corrupt_data)
    record = make_external_record("resource", "text/plain", b"hello")
    for corrupt_data in (b"", record[:-6], gzip.compress(record)[:-3], b"junk\r\n\r\n"):
        with pytest.raises(BadArchiveError):
            warc.parse_record(corrupt_data)


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 9
    responses = [
        *(
            (page_id, "http://a.example/é x\r\ny", text)
            for page_id, text in enumerate(EDGE_CASE_TEXTS, 100)
        ),
        *[(2, None, html_100_bytes)] * 2,
        *((page_id, "", html_99_bytes) for page_id in (5, 6)),
        (None, "no scheme", warc_like_html),
        (-7, "https://www.b.example", random_text(300_000)),
    ]
    revisits = [
        (3, None, html_100_bytes),
        (3, None, html_100_bytes),
        (None, None, html_100_bytes),
    ]
    pages_df = with_extra_columns(
        inline_table(spark, responses + revisits, SCHEMA), "digest", "payload"
    )
    output_dir = str(tmp_path / "an archive [1]")
    captured_at = datetime(2026, 3, 1, 12, tzinfo=UTC)
    with settings(spark, NO_BROADCAST):
        archives_df = write_archives(
            pages_df, output_dir, captured_at, archive_bytes=500
        )
        Path(output_dir, "left by a lost task.wacz").write_bytes(b"PK")
        records_df = read_records(read_index(list_archives(spark, output_dir)))
        resolved_df = resolve_revisits(records_df, ["page_id", "payload"])
        columns = (
            "int(page_id)",
            "record_type",
            "int(original.page_id)",
            "original.payload",
        )
        actual = resolved_df.selectExpr(*columns).collect()
    assert_same_rows(
        actual,
        [
            (page_id, "response", page_id, (html or "").encode())
            for page_id, _, html in responses
        ]
        + [(page_id, "revisit", 2, html.encode()) for page_id, _, html in revisits],
    )
    assert (
        archives_df.agg(F.sum("n_records")).first()[0]
        == len(actual)
        > archives_df.count()
        > 1
    )
    assert collect_sorted_tuples(resolved_df.select("captured_at").distinct()) == [
        (captured_at.replace(tzinfo=None),)
    ]
    assert (
        resolved_df.filter("page_id = 100").first().url
        == "http://a.example/%C3%A9%20x%0D%0Ay"
    )


def test_archives_are_readable_by_standard_tools_and_filters_skip_unmatched_records(
    spark, tmp_path
):
    pages = [
        (page_id, f"http://example.com/{page_id}", random_text(40, page_id))
        for page_id in range(50)
    ]
    archives_df = write_archives(
        inline_table(spark, pages, SCHEMA).coalesce(1), str(tmp_path)
    )
    (archive_path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(archive_path) as package:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            content = package.read(resource["path"])
            assert resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 50
        )

    index_df = read_index(archives_df.union(archives_df))
    offset, length = (
        index_df.filter("url = 'http://example.com/0'")
        .select("offset", "length")
        .first()
    )
    data = archive_path.read_bytes()
    archive_path.write_bytes(data[:offset] + bytes(length) + data[offset + length :])
    (record,) = read_records(index_df.filter("url = 'http://example.com/7'")).collect()
    assert (record.page_id, record.status, record.payload) == (
        "7",
        200,
        random_text(40, 7).encode(),
    )


def test_reads_third_party_archive(spark, tmp_path, monkeypatch):
    body = gzip.compress(b"hello")
    chunked_body = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        body[:5],
        len(body) - 5,
        body[5:],
    )
    http_headers = (
        b"HTTP/1.1 404 No\nTransfer-Encoding: chunked\nContent-Encoding: gzip\n\n"
    )
    records = {
        "a.warc": make_external_record(
            "response", "application/http", http_headers + chunked_body
        ),
        "b.warc.gz": gzip.compress(
            make_external_record(
                "response", "application/http", http_headers + b"plain"
            )
        ),
        "c.warc": make_external_record("resource", "text/plain", b"a\r\n\r\nb"),
    }
    entries = [
        {"filename": name, "offset": "3", "length": len(records[name])}
        for name in records
    ]
    index_lines = [
        "!meta 0 {}\n",
        *(f"key 2026 {json.dumps(entry)}\n" for entry in entries),
    ]
    members = {f"archive/{name}": b"..." + record for name, record in records.items()}
    members["indexes/index.cdx.gz"] = b"".join(
        gzip.compress(line.encode()) for line in index_lines
    )
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    (tmp_path / "my crawl.wacz").write_bytes(make_zip(members))

    archives_df = list_archives(spark, str(tmp_path))
    records_df = read_records(read_index(archives_df))
    assert collect_sorted_tuples(
        records_df.select("record_type", "status", "payload")
    ) == [
        ("resource", None, b"a\r\n\r\nb"),
        ("response", 404, b"hello"),
        ("response", 404, b"plain"),
    ]
    (tmp_path / "my crawl.wacz").write_bytes(
        make_zip(members, packed=("archive/a.warc",))
    )
    with pytest.raises(
        Exception, match="my crawl.wacz: a.warc is missing, or is not a stored"
    ):
        read_index(archives_df).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(inline_table(spark, [], SCHEMA), str(tmp_path)).isEmpty()
    records_df = read_records(read_index(list_archives(spark, str(tmp_path))))
    assert resolve_revisits(records_df, ["url"]).isEmpty()


def test_job_matches_equivalent_sql(spark, small):
    job = queries.archive_round_trip
    assert_matches_sql(job(spark, small), equivalent_sql(job), small)
