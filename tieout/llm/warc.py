"""Read and write WARC 1.1 archives as seekable Zstandard bundles.

An archive is a folder. In `bundles/*.warc.zst`, whole records are grouped into independent frames,
followed by a seek table. The Parquet table `index` maps each record id to its bundle, frame and
offset within that frame, so fetching a record reads only one frame.

Bundles are content-addressed and written atomically, and the index defines the archive's contents,
so failed or duplicate task attempts cannot corrupt the archive.
"""

import base64
import datetime as dt
import hashlib
import itertools
import string
from collections.abc import Iterable, Iterator
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    isnull,
    length,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.seekable import read_frame_offsets, build_seek_table
from tieout.llm.texts import batch_by_size
from tieout.operators.skew import join_aggregate, broadcast_if_small
from tieout.session import task_count
from tieout.sources.folders import Folder
from tieout.workspace import materialize, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_TASK = 32
_BYTES_PER_BATCH = 8 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 64 << 20,
) -> DataFrame:
    """Write a record for each row of `pages` to a new archive, and return its index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest `page_id` is
    stored as a response and the others as revisits. Null ids rank lowest, and record id breaks
    ties. Each frame holds up to `frame_bytes` of records, or a single oversized record, and each
    bundle holds up to `bundle_bytes` of frames.

    A null `html` becomes an empty payload and a null or empty `url` becomes `about:blank`. Invalid
    URI characters are percent-encoded. Record ids are derived from `page_id`, `url` and `html`, so
    rows that match on all three produce identical records. Other columns are ignored, and empty
    input produces an empty index.
    """
    spark = pages.sparkSession
    root = qualify_path(spark, folder)
    date = f"{captured_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (row["record_id"], row["page_id"], _record(row, date))
            for row in _rows(batches)
        )
        frames = _frames(records, frame_bytes)
        for bundle in batch_by_size(frames, bundle_bytes, lambda frame: len(frame[0])):
            yield _write_bundle(Folder(root), bundle)

    index = _prepare_captures(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: `record_id`, `page_id`, `bundle`, `frame`, in-frame `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_warc(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index entries, fetching only the frames that contain them.

    A revisit has a null `payload` and references its response in `refers_to`. The job fails if a
    record is corrupt or does not match its index entry.
    """
    root = qualify_path(entries.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batch_by_size(
            _fetch_records(Folder(root), _rows(batches)), _BYTES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                list(map(_parse_record, records)), _RECORD_SCHEMA
            )

    frame_bucket = expr(f"frame DIV {_FRAMES_PER_TASK}")
    return (
        entries.select(*_INDEX_SCHEMA.names)
        .repartition(task_count(entries.sparkSession), "bundle", frame_bucket)
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a `response` struct of `columns`, taken from a revisit's target or the record itself.

    `records` is read twice, so materialize it first.
    """
    response_struct = struct(*columns)
    responses = records.where("record_type = 'response'")
    join_key = col("record_id").alias("followed")
    responses_by_id = responses.groupBy(join_key).agg(
        first(response_struct).alias("response")
    )
    keyed_records = records.withColumn("followed", coalesce("refers_to", "record_id"))
    return join_aggregate(keyed_records, responses_by_id, ["followed"], "left").drop(
        "followed"
    )


def _prepare_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its record id, digest, and `payload` (or `original` for a revisit)."""
    record_hash = F.sha1(to_json(struct("page_id", "url", "digest")))
    uuid_regex_args = (
        r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "urn:uuid:$1-$2-5$3-8$4-$5",
    )
    captures = (
        pages.selectExpr("page_id", "url", "binary(ifnull(html, '')) AS payload")
        .withColumn("digest", F.sha1("payload"))
        .withColumn("record_id", regexp_replace(record_hash, *uuid_regex_args))
    )
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            expr("max(struct(page_id, record_id, url)) AS original"),
            expr("count(*) AS n"),
        )
        .where("n > 1")
        .selectExpr("digest AS shared", "original")
    )
    is_revisit = expr("digest = shared AND record_id != original.record_id")
    joined = captures.join(
        broadcast_if_small(materialize(originals)), is_revisit, "left"
    )
    return joined.drop("shared").withColumn(
        "payload", when(isnull("original"), joined.payload)
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record(capture: dict, date: str) -> bytes:
    original = capture["original"]
    payload = capture["payload"]
    if original:
        block = b""
        extra_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    else:
        block = (
            _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + _BLANK_LINE + payload
        )
        extra_fields = {"Content-Type": "application/http;msgtype=response"}
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(capture["digest"])),
        "Page-ID": capture["page_id"],
        **extra_fields,
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} does not fit its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest.hex(),
        "payload": payload,
    }


def _frames(
    records: Iterable[tuple], frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Compress (record id, page id, record) tuples, yielding each frame with its index entries."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    for batch in batch_by_size(records, frame_bytes, lambda record: len(record[2])):
        content, entries = bytearray(), []
        for record_id, page_id, record in batch:
            byte_range = {"offset": len(content), "length": len(record)}
            entries.append({"record_id": record_id, "page_id": page_id, **byte_range})
            content += record
        yield compressor.compress(content), entries


def _write_bundle(
    folder: Folder, frames: list[tuple[bytes, list[dict]]]
) -> pa.RecordBatch:
    content_hash = hashlib.sha256()
    sizes = []
    index = []
    for frame, entries in frames:
        content_hash.update(frame)
        sizes.append((len(frame), sum(entry["length"] for entry in entries)))
    path = f"bundles/{content_hash.hexdigest()[:32]}.warc.zst"
    with folder.writing(path) as stream:
        for frame_no, (frame, entries) in enumerate(frames):
            stream.write(frame)
            index += (entry | {"bundle": path, "frame": frame_no} for entry in entries)
        stream.write(build_seek_table(sizes))
    return pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)


def _fetch_records(folder: Folder, entries: Iterable[dict]) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor()
    for bundle, bundle_entries in itertools.groupby(entries, itemgetter("bundle")):
        with folder.open(bundle) as file:
            offsets = read_frame_offsets(file)
            for frame_no, frame_entries in itertools.groupby(
                bundle_entries, itemgetter("frame")
            ):
                start, end = offsets[frame_no : frame_no + 2]
                content = decompressor.decompress(file.read_at(end - start, start))
                for entry in frame_entries:
                    record = content[
                        entry["offset"] : entry["offset"] + entry["length"]
                    ]
                    if f"WARC-Record-ID: <{entry['record_id']}>".encode() not in record:
                        raise ValueError(
                            f"{entry['record_id']} is not where the index says"
                        )
                    yield record
