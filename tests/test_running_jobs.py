"""Test the CLI and how jobs resolve their output locations."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from pledgelake import cli
from pledgelake.reports.rankings import find_top_success
from pledgelake.session import get_shared_folder
from tests.support import to_multiset


def test_cli_passes_options_to_job(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    result_path = str(tmp_path / "result")
    options = [
        "--n",
        "none",
        "--today",
        "2025-05-01",
        "--ptype",
        "Gadgets",
        "--result",
        result_path,
    ]
    cli.main(["find_top_success", awkward, *options])
    expected_df = find_top_success(
        spark, awkward, n=None, today=date(2025, 5, 1), ptype="Gadgets"
    )
    assert (
        to_multiset(spark.read.parquet(result_path))
        == to_multiset(expected_df)
        != to_multiset([])
    )


def test_cli_help_lists_jobs():
    assert "bulk_load" in cli.build_parser().format_help()


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_checkpoint_dir_as_shared_folder():
    assert (
        get_shared_folder(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///s"}))
        == "hdfs:///s"
    )


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))
