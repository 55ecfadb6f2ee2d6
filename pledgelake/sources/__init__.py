"""Readers and writers for exports, snapshots, the journal and delimited text."""
