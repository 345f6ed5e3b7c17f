"""Feed curation and trend analytics on Spark DataFrames.

The library turns landed search-result pages into curated, de-duplicated and
capped item lists per feed run, publishes them as snapshots with a manifest,
and derives entity and topic trends, digests and exports from the snapshots.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst sees the whole plan. Rules (allow-list,
keywords, dictionaries, caps) are arguments, never globals read at run time.
"""

from feedloom.rules import FeedRules

__all__ = ["FeedRules"]
