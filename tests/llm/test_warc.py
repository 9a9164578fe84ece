"""Round-trip tests for the WARC normaliser, verified using only `gzip` and the index."""

import gzip
import hashlib
import json
from pathlib import Path

import pytest

from tests.rows import values
from ticklake.llm import warc_normaliser
from ticklake.llm.tables import PAGES
from ticklake.llm.warc import read_pages, write_archives
from ticklake.llm.warc_normaliser import normalise_archives, read_index, read_records
from ticklake.operators.frames import create_small_df


def make_warc_record(uri: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri: {uri}\r\nNote: in\r\n two lines"
    return (
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def read_gzip_members(directory: Path) -> dict[str, list[bytes]]:
    """Return each archive's decompressed gzip members, asserting that they are contiguous."""
    members_by_archive = {}
    for archive in directory.glob("*.gz"):
        data, end, members = archive.read_bytes(), 0, []
        for entry in map(json.loads, Path(f"{archive}.idx").read_text().splitlines()):
            assert entry["offset"] == end
            end += entry["length"]
            members.append(gzip.decompress(data[entry["offset"] : end]))
        assert end == len(data)
        members_by_archive[archive.name.rpartition("-")[0]] = members
    return members_by_archive


@pytest.fixture
def source(tmp_path) -> Path:
    return tmp_path / "as a whole"


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "by récord 100%"


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, source, target, no_broadcasts
):
    # Synthetic payload that resembles a WARC record header.
    header_like_body = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 5
    bodies = [
        header_like_body,
        None,
        "",
        "tiny",
        "tiny",
        header_like_body,
        "long " * 700_000,
        header_like_body,
    ]
    rows = [
        {"page_id": i, "url": f"x://é/{i}", "html": body}
        for i, body in enumerate(bodies)
    ]
    rows += [rows[0], rows[5], {"page_id": None, "url": None, "html": header_like_body}]
    rows += [{"page_id": 9, "url": "x://a\r\nb", "html": "c"}]
    write_archives(
        create_small_df(spark, rows, PAGES.schema), str(source), records_per_archive=2
    )
    report_df = normalise_archives(spark, str(source), str(target))
    assert set(values(report_df, "error")) == {None} and sum(
        values(report_df, "records")
    ) == len(rows)

    pages_df = read_pages(read_records(read_index(spark, str(target))))
    original_id_by_duplicate = {None: 0, 5: 0, 7: 0}
    assert values(
        pages_df, "page_id", "url", "payload", "record_type", "refers_to"
    ) == [
        (
            row["page_id"],
            row["url"] and row["url"].replace("\r\n", "%0D%0A"),
            (row["html"] or "").encode(),
            "revisit" if row["page_id"] in original_id_by_duplicate else "response",
            original_id_by_duplicate.get(row["page_id"]),
        )
        for row in sorted(
            rows, key=lambda row: (row["page_id"] is not None, row["page_id"])
        )
    ]
    source_archives = {
        file.name.split(".")[0]: file.read_bytes() for file in source.glob("*.gz")
    }
    normalised_archives = {
        name: b"".join(records) for name, records in read_gzip_members(target).items()
    }
    assert normalised_archives == {
        name: gzip.decompress(data) for name, data in source_archives.items()
    }
    stored_bytes = b"".join(normalised_archives.values())
    digest = hashlib.sha256(header_like_body.encode()).hexdigest()
    assert (
        stored_bytes.count(header_like_body.encode()),
        stored_bytes.count(f"sha256:{digest}".encode()),
    ) == (2, 6)


def test_preserves_complete_records_from_external_and_corrupt_archives(
    spark, source, target
):
    records = [
        make_warc_record("a", bytes(range(256))),
        make_warc_record("b", b""),
        make_warc_record("c", b"text " * 50),
    ]
    valid_warc = b"".join(records)
    # Synthetic archives; the last four are deliberately corrupt.
    files = {
        "whole": (gzip.compress(valid_warc), 3),
        "mixed": (
            gzip.compress(valid_warc[:100]) + gzip.compress(valid_warc[100:] + b"\r\n"),
            3,
        ),
        "empty": (gzip.compress(b""), 0),
        "short_block": (gzip.compress(valid_warc[:-20]), 2),
        "cut_stream": (gzip.compress(valid_warc, 0)[:-60], 2),
        "no_warc": (gzip.compress(records[0] + b"hello\r\n\r\n"), 1),
        "no_gzip": (valid_warc, 0),
    }
    source.mkdir()
    for name, (data, _) in files.items():
        (source / f"{name}.warc.gz").write_bytes(data)

    report_df = normalise_archives(spark, str(source), str(target))

    assert read_gzip_members(target) == {
        name: records[:count] for name, (_, count) in files.items()
    }
    corrupt_paths = values(report_df.where("error IS NOT NULL"), "source")
    assert {Path(path).name.split(".")[0] for path in corrupt_paths} == set(
        list(files)[3:]
    )
    selected_df = read_records(read_index(spark, str(target)).where("uri = 'c'"))
    actual = [
        (row.headers["note"], row.http, row.payload) for row in selected_df.collect()
    ]
    assert actual == [("in two lines", None, b"text " * 50)] * 2


def test_task_retry_is_idempotent(source, target):
    source.write_bytes(gzip.compress(make_warc_record("a", b"text")))
    target.mkdir()
    outputs = []
    for _ in range(2):
        warc_normaliser._normalise_file(f"file:{source}", f"file:{target}", level=6)
        outputs.append({file.name: file.read_bytes() for file in target.iterdir()})
    assert len(outputs[0]) == 2 and outputs[0] == outputs[1]


def test_raises_if_target_exists(spark, source, target):
    target.mkdir()
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(source), str(target))
