"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory of `.warc.zst` bundles and an `index` table that maps each record id to
its bundle, frame and offset within the frame. Fetching a record decompresses only that frame.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from pledgelake.llm import blobs, words
from pledgelake.llm.seekable import BundleReader, BundleWriter
from pledgelake.operators.joins import lookup, semi_join
from pledgelake.operators.lineage import materialize
from pledgelake.sources import folders

# The standard WARC profile URI for a revisit with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Characters allowed in a URI without percent-encoding, besides letters and digits.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_MAX_BUNDLE_RECORDS = 200_000

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 64 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory and return the index.

    The payload is the UTF-8 HTML, or empty for null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is stored as a response and the others as revisits
    of it. Null ids sort lowest, and ties go to the larger URL. Rows that match in all three
    columns each produce an identical record with the same id. A null URL is stored as
    `about:invalid`, and characters not allowed in a URI are percent-encoded. Each page must fit in
    task memory. Empty input produces an empty index.

    Only digests are aggregated. Pages are shuffled only if the duplicate digests are too large to
    broadcast, in which case a payload shared by many pages is split across tasks to avoid skew.
    """
    spark = pages.sparkSession
    path = folders.qualify_path(spark, path)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.selectExpr(
        "struct(bigint(page_id) AS page_id, url) AS page",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", sha2("payload", 256))
    duplicates = materialize(
        pages.where(length("payload") >= min_revisit_bytes)
        .select("content", "page")
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[span]
            for batch in batches
            for span in words.slice_by_bytes(batch["payload"])
        )
        rows = (row for chunk in slices for row in chunk.to_pylist())
        for part_number in itertools.count():
            bundle = BundleWriter(frame_bytes, level)
            entries = []
            for row in rows:
                record_id, record = _format_record(date, **row)
                frame, offset = bundle.add(record)
                entries.append(
                    (record_id, row["page"]["page_id"], frame, offset, len(record))
                )
                if (
                    bundle.compressed_bytes >= bundle_bytes
                    or len(entries) == _MAX_BUNDLE_RECORDS
                ):
                    break
            if not entries:
                return
            content = bundle.finish()
            name = f"{blobs.make_part_name(part_number, content)}.warc.zst"
            blobs.write_blob(f"{path}/{name}", content)
            yield pa.record_batch(
                [*zip(*entries, strict=True), [name] * len(entries)], _INDEX_SCHEMA
            )

    index = lookup(pages, duplicates, "content", "left").mapInArrow(
        write_bundles, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Parse every record in an archive, validating each response against its digest.

    A revisit has a null `payload` and references its response in `refers_to_id`.
    """
    path = folders.qualify_path(spark, path)

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
            with blobs.open_blob(f"{path}/{name}") as file:
                bundle = BundleReader(file)
                for frame in map(bundle.frame, range(len(bundle))):
                    yield pa.RecordBatch.from_pylist(
                        list(parse_records(frame)), _RECORD_SCHEMA
                    )

    bundles = blobs.get_distinct_files(spark.read.parquet(f"{path}/index"), "bundle")
    return bundles.mapInArrow(read_bundles, from_arrow_schema(_RECORD_SCHEMA))


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Like `read_archive`, but fetch records by `record_id`, reading only their frames."""
    spark = record_ids.sparkSession
    path = folders.qualify_path(spark, path)

    def read_frame(entries: pa.Table) -> pa.Table:
        locations = entries.to_pylist()
        with blobs.open_blob(f"{path}/{locations[0]['bundle']}") as file:
            frame = BundleReader(file).frame(locations[0]["frame"])
        content = b"".join(
            frame[loc["offset"] : loc["offset"] + loc["length"]] for loc in locations
        )
        return pa.Table.from_pylist(list(parse_records(content)), _RECORD_SCHEMA)

    entries = semi_join(
        spark.read.parquet(f"{path}/index"), record_ids.select("record_id")
    )
    return entries.groupBy("bundle", "frame").applyInArrow(
        read_frame, from_arrow_schema(_RECORD_SCHEMA)
    )


def parse_records(content: bytes) -> Iterator[dict[str, Any]]:
    """Parse concatenated records, splitting by Content-Length so payloads can contain any bytes."""
    start = 0
    while start < len(content):
        header_end = content.index(_BLANK_LINE, start)
        lines = content[start:header_end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["Content-Length"])
        payload = None
        if fields["WARC-Type"] == "response":
            payload = content[block_start:block_end].partition(_BLANK_LINE)[2]
            if _digest(payload) != fields["WARC-Payload-Digest"]:
                raise ValueError(
                    f"the payload of {fields['WARC-Record-ID']} fails its digest"
                )
        yield {
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "url": (
                None
                if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
                else fields["WARC-Target-URI"]
            ),
            "refers_to_id": fields.get("WARC-Refers-To"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload,
        }
        start = block_end + len(_BLANK_LINE)


def _format_record(
    date: str, content: str, page: dict, payload: bytes, original: dict | None
) -> tuple[str, bytes]:
    is_revisit = original not in (None, page)
    http_headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(payload)),
    ]
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, content),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": _digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, content),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return (
        fields["WARC-Record-ID"],
        _format_header("WARC/1.1", fields.items()) + block + _BLANK_LINE,
    )


def _format_header(first_line: str, fields: Iterable[tuple[str, object]]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _target_uri(page: dict) -> str:
    return (
        _PLACEHOLDER_URL
        if page["url"] is None
        else quote(page["url"], safe=_URI_SAFE_CHARS)
    )


def _record_id(page: dict, content: str) -> str:
    name = f"{page['page_id']} {_target_uri(page)} {content}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
