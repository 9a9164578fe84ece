"""Convert single-stream gzipped WARC archives into splittable archives for parallel reads.

A gzip stream can only be read sequentially. The normaliser decompresses each file once and
rewrites every record, byte for byte, as a separate gzip member. It also writes a sidecar JSON
Lines index with one entry per record, which gives any task random access to any record.

Each task streams one file at a time and keeps one record in memory. Files are opened through
`pyarrow.fs`, so the directories can be on HDFS, S3, GCS or a mount shared by all executors.
"""

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklake.session import get_shuffle_partitions
from ticklake.storage.files import ManagedFolder, qualify_path
from ticklake.storage.scratch import materialize

RECORD_END = "\r\n\r\n"
INDEX_SUFFIX = ".idx"

_REPORT_SCHEMA = "source string, archive string, records long, error string"
_INDEX_SCHEMA = (
    "file string, offset long, length long, type string, id string, uri string"
)
_RECORD_SCHEMA = "archive string, offset long, headers map<string,string>, http binary, payload binary"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24

# Requested records that start in the same byte range of this size are fetched in one read.
_RANGE_READ_BYTES = 2**21

_HEADER_FIELD = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when the decompressed data is not a sequence of complete WARC records."""


def normalise_archives(
    spark: SparkSession, source_dir: str, target_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite the `*.gz` files in `source_dir` to a new `target_dir` at gzip compression `level`.

    Returns one row per file with the `source` path, the new `archive` path, the `records` count
    and an `error` that is null unless the file is corrupt. Records before the corruption are kept.
    Multi-member files and files with no records are also supported.
    """
    target_dir = qualify_path(spark, ManagedFolder(spark, target_dir).path)
    report_schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_file(path, target_dir, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, report_schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.gz")
        .load(source_dir)
    )
    return materialize(
        files_df.select("path").mapInArrow(normalise_partition, _REPORT_SCHEMA)
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the `archive`, `offset`, `length`, `type`, `id` and `uri` of each normalised record."""
    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(archive_dir)
    )
    archive_path = F.concat(F.lit(f"{qualify_path(spark, archive_dir)}/"), "file")
    return index_df.withColumn("file", archive_path).withColumnRenamed(
        "file", "archive"
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records referenced by rows from `read_index`, decompressing only those records.

    Each row has the `archive`, `offset`, WARC `headers` keyed by lower-case name, and `payload`.
    For HTTP messages, `http` holds the start line and headers, and `payload` holds the body.
    """
    record_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (archive_path, _), range_entries in groupby(
            entries, itemgetter("archive", "stretch")
        ):
            yield from _iter_record_batches(
                _fetch_record_range(archive_path, list(range_entries)), record_schema
            )

    range_id = F.floor(F.col("offset") / _RANGE_READ_BYTES).alias("stretch")
    return (
        index_df.select("archive", "offset", "length", range_id)
        .repartition(
            get_shuffle_partitions(index_df.sparkSession), "archive", "stretch"
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(fetch_partition, _RECORD_SCHEMA)
    )


def _normalise_file(source_path: str, target_dir: str, level: int) -> dict:
    stem = source_path.rpartition("/")[2].partition(".")[0]
    file_name = (
        f"{stem}-{hashlib.sha256(source_path.encode()).hexdigest()[:12]}.warc.gz"
    )
    report = {
        "source": source_path,
        "archive": f"{target_dir}/{file_name}",
        "records": 0,
        "error": None,
    }
    file_system, path = _resolve_filesystem(source_path)
    with (
        gzip.open(
            file_system.open_input_stream(path, None, _CHUNK_BYTES)
        ) as warc_stream,
        _atomic_write(f"{target_dir}/{file_name}{INDEX_SUFFIX}") as index_file,
        _atomic_write(f"{target_dir}/{file_name}") as archive_file,
    ):
        try:
            for headers, member in _iter_gzip_members(warc_stream, level):
                entry = {
                    "file": file_name,
                    "offset": archive_file.tell(),
                    "length": archive_file.write(member),
                }
                entry["type"], entry["id"], entry["uri"] = map(
                    headers.get, ("warc-type", "warc-record-id", "warc-target-uri")
                )
                index_file.write(f"{json.dumps(entry)}\n".encode())
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            report["error"] = str(exc)
    return report


def _iter_gzip_members(
    warc_stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and gzip member. Only Content-Length marks a record's end."""
    while header_block := _read_header_block(warc_stream):
        headers = _parse_headers(header_block)
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            raise CorruptArchiveError("A record states no length.")
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        remaining_bytes = int(headers["content-length"])
        parts = [compressor.compress(header_block)]
        while remaining_bytes:
            if not (chunk := warc_stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise CorruptArchiveError("The last record is cut off.")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield headers, b"".join(
            [*parts, compressor.compress(RECORD_END.encode()), compressor.flush()]
        )


def _read_header_block(warc_stream: BinaryIO) -> bytes:
    """Read the next record's headers and the blank line after them. Return empty bytes at EOF."""
    while (line := warc_stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    header_block = bytearray(line)
    while header_block and line not in (b"\r\n", b"\n"):
        line = warc_stream.readline(_MAX_HEADER_BYTES)
        if (
            not line
            or not header_block.startswith(b"WARC/")
            or len(header_block) > _MAX_HEADER_BYTES
        ):
            raise CorruptArchiveError(
                f"No whole WARC header at {bytes(header_block[:40])!r}."
            )
        header_block += line
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    fields = _HEADER_FIELD.findall(header_block.decode(errors="replace"))
    return {
        name.lower(): " ".join(map(str.strip, value.split("\n")))
        for name, value in fields
    }


def _fetch_record_range(archive_path: str, entries: list[dict]) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(archive_path)
    start = entries[0]["offset"]
    end = entries[-1]["offset"] + entries[-1]["length"]
    with file_system.open_input_file(path) as file:
        buffer = memoryview(file.read_at(end - start, start))
    for entry in entries:
        member = buffer[entry["offset"] - start :][: entry["length"]]
        header_block, body = _BLANK_LINE.split(
            zlib.decompress(member, _GZIP_FORMAT), maxsplit=1
        )
        headers = _parse_headers(header_block)
        http_headers = None
        payload = body[: int(headers["content-length"])]
        if headers.get("content-type", "").startswith("application/http"):
            http_headers, payload, *_ = *_BLANK_LINE.split(payload, maxsplit=1), b""
        yield entry | {"headers": headers, "http": http_headers, "payload": payload}


def _iter_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches bounded by decompressed payload size, regardless of the compression ratio."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"])
        if buffered_bytes >= _RANGE_READ_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


@contextmanager
def _atomic_write(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it. All task attempts write identical bytes."""
    file_system, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, None, _CHUNK_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe="/:@"))
