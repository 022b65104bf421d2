"""Readers and writers: declared-schema tables, the vote log and the snapshot store."""
