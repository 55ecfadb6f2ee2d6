"""Spark jobs for data integrity and analytics on a crowdfunding site."""

from pledgelake.session import build_session
from pledgelake.sources.snapshots import SnapshotStore
from pledgelake.sources.tables import Tables, open_tables

__all__ = ["SnapshotStore", "Tables", "build_session", "open_tables"]
