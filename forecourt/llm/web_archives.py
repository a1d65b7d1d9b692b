"""Read and write web archives in the WACZ layout: ZIP files with WARC members and a CDXJ index.

Archives are read without extraction. The ZIP central directory locates the stored WARC members and
the indexes, and the indexes give each record's offset within its member. The index is a DataFrame,
so it can be filtered first, and the remaining byte ranges are distributed across the cluster
regardless of archive size. Executors open archives through PyArrow, which requires shared storage.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import unique_column_name
from forecourt.llm import warc
from forecourt.llm.batches import Columns, rows_to_column_batches, map_chunks
from forecourt.llm.columns import sanitize_utf8
from forecourt.llm.steps import materialize, temporary_steps
from forecourt.llm.zip_directory import (
    STORED,
    BadArchiveError,
    ZipMember,
    inflate,
    read_directory,
)
from forecourt.operators.joins import skew_join
from forecourt.session import shuffle_partitions
from forecourt.sources.folders import Folder, escape_glob

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MANIFEST = "manifest"
_DATA_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

# Capped because each writer holds its archive's index in memory.
_RECORDS_PER_ARCHIVE = 200_000

# One task reads all records that start in a block, coalescing nearby ranges into one request.
_BLOCK_BYTES = 4 << 20
_MAX_GAP_BYTES = 64 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = _EPOCH,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write a record per row into new archives in ``folder``, and return ``(archive, n_records)``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the rest become revisit records. Null HTML is written
    as an empty payload and a null URL as ``about:blank``. A page with a null id is never the target
    of a revisit, and duplicate rows each get a record.

    Each task attempt writes to new file names, and the folder's manifest lists only archives from
    attempts that Spark accepted, so task retries do not duplicate records.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    target = Folder(spark, folder)
    pages = pages.select(
        F.col(page_id_col).alias("page_id"),
        sanitize_utf8(url_col).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.xxhash64(page_id_col).alias("id_hash"),
    )
    with temporary_steps() as store:
        large_pages = store(
            pages.filter(F.length("payload") >= min_revisit_bytes).drop(
                "url", "payload"
            )
        )
        originals = large_pages.groupBy("digest").agg(
            F.min("page_id").alias("original_id"), F.count("*").alias("count")
        )
        revisits = store(
            skew_join(
                large_pages, store(originals.filter(F.col("count") > 1)), ["digest"]
            )
            .filter(~F.col("page_id").eqNullSafe(F.col("original_id")))
            .select("id_hash", "digest", "original_id")
            .distinct()
        )
        write_partition = partial(
            _write,
            folder=target.path,
            captured_at=captured_at.astimezone(UTC),
            limit=archive_bytes,
        )
        marked_pages = pages.join(revisits, ["id_hash", "digest"], "left")
        archives = materialize(
            map_chunks(marked_pages, write_partition, "archive string, n_records long")
        )
    manifest = archives.withColumn("archive", F.substring_index("archive", "/", -1))
    manifest.write.mode("append").parquet((target / _MANIFEST).path)
    return archives


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """List ``archive`` paths from the folder's manifest, or by glob if it has no manifest."""
    source = Folder(spark, folder)
    if source.has(_MANIFEST):
        manifest = spark.read.parquet(escape_glob((source / _MANIFEST).path))
        return manifest.select(
            F.concat(F.lit(f"{source.path}/"), "archive").alias("archive")
        )
    reader = spark.read.format("binaryFile")
    reader = reader.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(escape_glob(source.path)).select(F.col("path").alias("archive"))


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its ``offset`` and ``length`` in the ZIP file.

    Also includes ``archive``, ``url``, ``timestamp`` and ``mime``. Null paths are skipped and
    duplicate paths are read once. An archive that is corrupt, has no index or applies ZIP
    compression to its WARC members fails the job with `BadArchiveError`.
    """

    def read_partition(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = chain.from_iterable(
            _read_index_entries(row["archive"]) for row in _rows(pieces)
        )
        return rows_to_column_batches(
            entries, lambda entry: len(entry["archive"]) + len(entry["url"] or "")
        )

    num_partitions = shuffle_partitions(archives.sparkSession)
    paths = (
        archives.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )
    schema = "archive string, offset long, length long, url string, timestamp string, mime string"
    return map_chunks(paths, read_partition, schema)


def read_records(index: DataFrame) -> DataFrame:
    """Range-read and parse the records referenced by rows from `read_index`.

    A revisit has an empty ``payload``, and the record id of its response in ``refers_to``.
    """

    def read_partition(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = groupby(_rows(pieces), itemgetter("archive", "block"))
        records = (
            record
            for (archive, _), entries in blocks
            for record in _read_block(archive, entries)
        )
        return rows_to_column_batches(records, lambda record: len(record["payload"]))

    block = F.floor(F.col("offset") / _BLOCK_BYTES).alias("block")
    ranges = (
        index.select("archive", "offset", "length", block)
        .repartition(shuffle_partitions(index.sparkSession), "archive", "block")
        .sortWithinPartitions("archive", "offset")
    )
    schema = """
        archive string, offset long, record_id string, record_type string, refers_to string,
        page_id string, url string, captured_at string, status int, content_type string,
        payload binary"""
    records = map_chunks(ranges, read_partition, schema)
    return records.withColumn("captured_at", F.try_to_timestamp("captured_at"))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct holding ``columns`` from each record's original response.

    A response is its own original. For a revisit, the struct is null if the referenced response is
    not in ``records``. The input is materialized to avoid rereading the archives, so reduce the
    payloads to what is needed first.
    """
    records = materialize(records.drop("original"))
    join_key = unique_column_name(records, "_response")
    original = F.struct(*columns).alias("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).withColumn(join_key, F.col("refers_to"))
    responses = records.filter(~is_revisit).select(
        F.col("record_id").alias(join_key), original
    )
    revisited = materialize(
        responses.join(revisits.select(join_key).distinct(), join_key).dropDuplicates(
            [join_key]
        )
    )
    resolved = skew_join(
        revisits, revisited, [join_key], "left", salt_by=["record_id"]
    ).drop(join_key)
    return records.filter(~is_revisit).select("*", original).unionByName(resolved)


def _write(
    pieces: Iterator[pa.RecordBatch], folder: str, captured_at: datetime, limit: int
) -> Iterator[Columns]:
    pages = _rows(pieces)
    for first_page in pages:
        archive = f"{folder}/{uuid.uuid4().hex}.wacz"
        fs, path = _resolve_filesystem(archive)
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            with zipfile.ZipFile(stream, "w") as zip_file:
                count = _write_archive_contents(
                    zip_file, chain([first_page], pages), captured_at, limit
                )
        yield {"archive": [archive], "n_records": [count]}


def _write_archive_contents(
    zip_file: zipfile.ZipFile, pages: Iterator[dict], captured_at: datetime, limit: int
) -> int:
    """Write pages until the archive is full, then its index and metadata. Return the page count."""
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    with zip_file.open(_DATA_MEMBER, "w", force_zip64=True) as member:
        for page in pages:
            record, uri = warc.build_record(page, captured_at), warc.target_uri(
                page["url"]
            )
            entry = {
                "url": uri,
                "mime": "text/html" if page["original_id"] is None else "warc/revisit",
                "status": "200",
                "digest": f"sha256:{page['digest']}",
                "filename": posixpath.basename(_DATA_MEMBER),
                "offset": size,
                "length": len(record),
            }
            index_lines.append(
                f"{warc.index_key(uri)} {timestamp} {json.dumps(entry)}\n"
            )
            size += member.write(record)
            digest.update(record)
            if size >= limit or len(index_lines) >= _RECORDS_PER_ARCHIVE:
                break
    index = "".join(sorted(index_lines)).encode()
    zip_file.writestr(zipfile.ZipInfo(_INDEX_MEMBER), index, zipfile.ZIP_DEFLATED)
    members = (_DATA_MEMBER, size, digest), (
        _INDEX_MEMBER,
        len(index),
        hashlib.sha256(index),
    )
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "bytes": length,
            "hash": f"sha256:{checksum.hexdigest()}",
        }
        for path, length, checksum in members
    ]
    metadata = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    zip_file.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(metadata))
    return len(index_lines)


def _read_index_entries(archive: str) -> Iterator[dict]:
    with _open_archive(archive) as file:
        members = read_directory(file)
        warc_offsets = {
            name.removeprefix("archive/"): member.data_offset(file)
            for name, member in members.items()
            if member.method == STORED and name.endswith((".warc", ".warc.gz"))
        }
        indexes = [
            member for name, member in members.items() if name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise BadArchiveError("there is no index")
        for line in chain.from_iterable(_iter_lines(file, index) for index in indexes):
            if not line.strip() or line.startswith(b"!"):
                continue
            _, timestamp, fields = line.decode().split(" ", 2)
            entry = json.loads(fields)
            if entry["filename"] not in warc_offsets:
                raise BadArchiveError(
                    f"{entry['filename']} is missing, or is not a stored member"
                )
            yield {
                "archive": archive,
                "offset": warc_offsets[entry["filename"]] + int(entry["offset"]),
                "length": int(entry["length"]),
                "url": entry.get("url"),
                "timestamp": timestamp,
                "mime": entry.get("mime"),
            }


def _iter_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    chunks, partial_line = member.chunks(file), b""
    for chunk in (
        inflate(chunks, warc.GZIP_WBITS) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_block(archive: str, entries: Iterable[Mapping]) -> Iterator[dict]:
    requests: list[list[tuple[int, int]]] = []
    for entry in entries:
        if not requests or entry["offset"] > requests[-1][-1][1] + _MAX_GAP_BYTES:
            requests.append([])
        requests[-1].append((entry["offset"], entry["offset"] + entry["length"]))
    with _open_archive(archive) as file:
        for ranges in requests:
            base_offset = ranges[0][0]
            data = file.read_at(
                max(end for _, end in ranges) - base_offset, base_offset
            )
            for start, end in ranges:
                record = warc.parse_record(
                    data[start - base_offset : end - base_offset]
                )
                yield {"archive": archive, "offset": start, **record}


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(archive)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except BadArchiveError as error:
        raise BadArchiveError(f"{archive}: {error}") from error


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop-style path to a PyArrow filesystem and path."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _rows(pieces: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in pieces)
