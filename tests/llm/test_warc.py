import datetime as dt
import hashlib
import re
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpus import generate_text, with_conflicting_columns
from tieout.llm.warc import resolve_revisits, read_index, read_warc, write_warc

CAPTURED_AT = dt.datetime(2024, 5, 6, 12, tzinfo=dt.UTC)
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic headers in a payload and a URL check that header injection cannot corrupt a record.
ROWS = [
    *((n, f"http://a.invalid/{n}", generate_text(100, n)) for n in range(100, 160)),
    *((n, f"http://copy.invalid/{n}", LARGE) for n in (1, 30, 4, None)),
    *((n, "http://small.invalid/", SMALL) for n in (5, 6)),
    (7, None, None),
    (8, "http://a.invalid/é b\r\nWARC-Type: revisit", ""),
    (9, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (10, "http://long.invalid/", generate_text(300_000, 1)),
    *[(11, "http://twice.invalid/", "y" * 2000)] * 2,
]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    pages_df = with_conflicting_columns(pages(spark, ROWS), "original", "shared")
    write_warc(
        pages_df, str(archive_dir), CAPTURED_AT, frame_bytes=4000, bundle_bytes=4000
    )
    return archive_dir


def test_round_trip_preserves_all_payloads(spark, archive):
    records_df = read_warc(read_index(spark, str(archive)), str(archive))
    resolved = resolve_revisits(records_df, "page_id", "payload").collect()
    assert Counter(
        (row.page_id, row.response.payload.decode()) for row in resolved
    ) == Counter((page_id, html or "") for page_id, _, html in ROWS)
    for row in resolved:
        assert row.payload_digest == hashlib.sha1(row.response.payload).hexdigest()
    revisits = {
        row.page_id: row.response.page_id
        for row in resolved
        if row.record_type == "revisit"
    }
    assert revisits == {1: 30, 4: 30, None: 30}
    urls = {row.page_id: row.url for row in resolved}
    assert urls[7] == urls[9] == "about:blank"
    assert urls[8] == "http://a.invalid/%C3%A9%20b%0D%0AWARC-Type:%20revisit"


def test_standard_zstd_reader_yields_well_formed_records(archive):
    n_records = 0
    for bundle in archive.glob("bundles/*"):
        decompressor = zstandard.ZstdDecompressor()
        reader = decompressor.stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        remaining = reader.readall()
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2024-05-06T12:00:00Z" in header
            )
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
            n_records = n_records + 1
    assert n_records == len(ROWS)


def test_seek_table_and_index_locate_each_record(spark, archive):
    entries = read_index(spark, str(archive)).collect()
    assert any(entry.frame and entry.offset for entry in entries)
    for entry in entries:
        data = (archive / entry.bundle).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        header, *sizes = struct.iter_unpack("<II", data[-17 - 8 * n_frames : -9])
        assert (magic, header) == (0x8F92EAB1, (0x184D2A5E, 8 * n_frames + 9))
        start = sum(compressed for compressed, _ in sizes[: entry.frame])
        frame = zstandard.decompress(data[start : start + sizes[entry.frame][0]])
        record = frame[entry.offset : entry.offset + entry.length]
        assert len(frame) == sizes[entry.frame][1]
        assert record.startswith(b"WARC/1.1") and entry.record_id.encode() in record


def test_corrupt_frame_raises_and_other_frames_remain_readable(spark, tmp_path):
    index_df = write_warc(
        pages(spark, ROWS[:3]).coalesce(1), str(tmp_path), CAPTURED_AT, frame_bytes=1
    )
    # Simulate corruption in the first frame.
    (bundle,) = tmp_path.glob("bundles/*")
    data = bundle.read_bytes()
    bundle.write_bytes(data[:100] + bytes(20) + data[120:])
    assert (
        read_warc(index_df.filter("frame = 2"), str(tmp_path)).first().payload.decode()
        == ROWS[2][2]
    )
    with pytest.raises(PythonException):
        read_warc(index_df, str(tmp_path)).collect()


def test_resolves_many_duplicate_groups_with_shuffle_join(spark, tmp_path, tiny_tasks):
    rows = [(n, None, f"{LARGE} {n % 10}") for n in range(30)]
    records_df = read_warc(
        write_warc(pages(spark, rows), str(tmp_path), CAPTURED_AT), str(tmp_path)
    )
    resolved = resolve_revisits(records_df, "page_id").collect()
    responses = {row.page_id: row.response.page_id for row in resolved}
    assert responses == {n: 20 + n % 10 for n in range(30)}


def test_handles_empty_input(spark, tmp_path):
    index_df = write_warc(pages(spark, []), str(tmp_path), CAPTURED_AT)
    assert read_warc(index_df, str(tmp_path)).collect() == []
