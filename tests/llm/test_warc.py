from __future__ import annotations

import struct
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from pledgelake.llm import queries, warc
from pledgelake.llm.seekable import BundleReader, BundleWriter
from tests.llm.made_up import (
    PAGES,
    frame,
    generate_text,
    run_reference_sql,
    write_corpus,
)
from tests.support import assert_same, to_multiset

# Synthetic pages. One embeds a fake WARC header in its body; one attempts URL header injection.
FAKE_WARC_HEADER = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (3, "http://b.example/", "<p>é</p>"),
    (None, "http://c.example/", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://d.example/\r\nWARC-Type: x", FAKE_WARC_HEADER),
    (7, "http://e.example/", generate_text("long", 40_000)),
    (8, "http://f.example/", "twice"),
    (8, "http://f.example/", "twice"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("pages") / "archive"
    regular_pages = [
        (n, f"http://g.example/{n}", generate_text(n)) for n in range(100, 300)
    ]
    pages_df = frame(spark, EDGE_CASE_PAGES + regular_pages, PAGES)
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    index_df = warc.write_archive(
        pages_df, str(archive_dir), captured_at, frame_bytes=3000, bundle_bytes=4000
    )
    return archive_dir, index_df.collect()


def test_sample_pages_match_reference_sql(spark, sample):
    corpus_dir = sample("sf0.01")
    assert_same(
        queries.archived_pages(spark, corpus_dir),
        run_reference_sql("archived_pages", corpus_dir),
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_duplicates_become_revisits_of_highest_page_id(spark, tmp_path, pages):
    corpus_dir = write_corpus(tmp_path, pages=pages)
    assert_same(
        queries.archived_pages(spark, corpus_dir),
        run_reference_sql("archived_pages", corpus_dir),
    )


def test_records_round_trip_byte_for_byte(spark, archive):
    records_df = warc.read_archive(spark, str(archive[0])).where(
        "page_id IS NULL OR page_id < 100"
    )
    assert to_multiset(
        records_df.select("page_id", "url", "record_type", "payload")
    ) == Counter(
        [
            (1, "http://a.example/", "revisit", None),
            (3, "http://b.example/", "response", "<p>é</p>".encode()),
            (None, "http://c.example/", "revisit", None),
            (4, None, "revisit", None),
            (5, "", "response", b""),
            (
                6,
                "http://d.example/%0D%0AWARC-Type:%20x",
                "response",
                FAKE_WARC_HEADER.encode(),
            ),
            (
                7,
                "http://e.example/",
                "response",
                generate_text("long", 40_000).encode(),
            ),
            *[(8, "http://f.example/", "response", b"twice")] * 2,
        ]
    )


def test_bundles_are_read_across_multiple_partitions(spark, archive):
    partition_ids_df = warc.read_archive(spark, str(archive[0])).selectExpr(
        "spark_partition_id()"
    )
    assert len(to_multiset(partition_ids_df)) > 1


def test_fetches_records_by_id(spark, archive):
    archive_dir, index = archive
    mid_frame_rows = [
        row for row in index if row.frame > 0 and row.offset > 0 and row.page_id >= 100
    ][::9]
    ids_df = spark.createDataFrame(
        [(row.record_id,) for row in mid_frame_rows], "record_id string"
    )
    assert mid_frame_rows and to_multiset(
        warc.fetch_records(ids_df, str(archive_dir)).select("page_id", "payload")
    ) == {
        (row.page_id, generate_text(row.page_id).encode()): 1 for row in mid_frame_rows
    }


def test_bundles_are_readable_by_standard_zstd_decompressor(archive):
    archive_dir, index = archive
    assert {file.name for file in archive_dir.glob("*.warc.zst")} == {
        row.bundle for row in index
    }
    record_count = 0
    for file in archive_dir.glob("*.warc.zst"):
        compressed = file.read_bytes()
        frame_count = 1 + max(row.frame for row in index if row.bundle == file.name)
        assert compressed[-9:] == struct.pack("<I", frame_count) + bytes.fromhex(
            "80 b1 ea 92 8f"
        )
        reader = zstandard.ZstdDecompressor().stream_reader(
            compressed, read_across_frames=True
        )
        content = reader.read()
        assert (
            content.startswith(b"WARC/1.1\r\n")
            and b"Date: 2025-01-02T00:00:00Z\r\n" in content
        )
        record_count += len(list(warc.parse_records(content)))
    assert record_count == len(index) == 209


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = frame(
        spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "éé"), (4, "u", "éé")], PAGES
    )
    archive_dir = str(tmp_path / "archive")
    warc.write_archive(
        pages_df, archive_dir, datetime(2025, 1, 2, tzinfo=UTC), min_revisit_bytes=4
    )
    revisits_df = warc.read_archive(spark, archive_dir).where("record_type = 'revisit'")
    assert [row.page_id for row in revisits_df.collect()] == [3]


def test_corruption_is_detected_and_other_frames_remain_readable():
    writer = BundleWriter(frame_bytes=8, level=3)
    assert list(map(writer.add, (b"first", b"second", b"third"))) == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    # Deliberately corrupt the first frame.
    corrupted = b"".join(writer.finish()).replace(b"second", b"sekond")
    reader = BundleReader(pa.BufferReader(corrupted))
    assert reader.frame(1) == b"third"
    with pytest.raises(ValueError, match="frame 0 is damaged"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(corrupted[:-1]))
