"""Readers for plays, the changelog topic, the serving table and the offset ledger."""

from airtally.sources.plays import read_plays, stream_plays
from airtally.sources.tables import read_ledger, read_serving
from airtally.sources.topic import read_topic, stream_topic

__all__ = ["read_plays", "stream_plays", "read_topic", "stream_topic", "read_serving", "read_ledger"]
