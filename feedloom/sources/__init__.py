"""Readers for the feed tables and for landed search responses."""

from feedloom.sources.tables import FeedTables, read_table

__all__ = ["FeedTables", "read_table"]
