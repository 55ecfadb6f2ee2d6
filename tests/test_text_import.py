"""Tests for delimited text round trips and for quarantining malformed pledge records."""

from __future__ import annotations

import itertools
from datetime import date
from decimal import Decimal

from pledgelake import SnapshotStore
from pledgelake.plans.imports import import_pledges
from pledgelake.sources.delimited import read_delimited, write_delimited


def test_delimited_round_trip_preserves_strings(spark, tmp_path):
    tokens = [
        "",
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\0",
        "﻿",
        "\U0001f600",
    ]
    texts = [
        None,
        "null",
        "\\N",
        "x" * 50_000,
        *map("".join, itertools.product(tokens, repeat=3)),
    ]
    rows = [(index, text, text) for index, text in enumerate(texts)]
    folder = str(tmp_path / "text")
    write_delimited(
        spark.createDataFrame(rows, "n long, middle string, last string"), folder
    )
    result = read_delimited(
        spark, folder, {"n": "bigint", "middle": "string", "last": "string"}
    )
    assert sorted(map(tuple, result.select("n", "middle", "last").collect())) == rows


def test_malformed_records_are_quarantined(spark, tmp_path):
    # Synthetic records, most of them intentionally malformed.
    records = {
        '1,a@example.com,"",5,2025-3-4,,10.5': "ok",
        "2,,print,,25-12-31,2025-03-04,-1": "ok",
        "3,a@example.com,print,5,2025-2-30,,n/a": "bad_date",
        "4,a@example.com,print,5,2025-3-4,2025,1": "bad_date",
        "5,a@example.com,print,5,2025-3-4,,0.004": "bad_amount",
        "6,a@example.com,print,5,2025-3-4,,99999999999999999": "bad_amount",
        "7,a@example.com,print,five,2025-3-4,,1": "bad_record",
        "8,a@example.com,print": "bad_record",
        "9,a@example.com,print,5,2025-3-4,,1,surplus": "bad_record",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/pledges.csv").write_text("\n".join(records) + "\n")
    store = SnapshotStore(spark, str(tmp_path / "out"))
    for _ in range(2):
        result = import_pledges(spark, str(tmp_path / "in"), out=store.folder)
        assert [row.status for row in result.orderBy("seq").collect()] == list(
            records.values()
        )
    assert [
        tuple(row) for row in store.read("imported_pledges").orderBy("seq").collect()
    ] == [
        (1, "a@example.com", "", 5, date(2025, 3, 4), None, Decimal("10.50")),
        (2, None, "print", None, date(25, 12, 31), date(2025, 3, 4), Decimal("-1.00")),
    ]
    quarantined = store.read("quarantine/imported_pledges").collect()
    assert len(quarantined) == 7
    assert all("a@example.com" in row.raw for row in quarantined)
