"""Feed declarations and readers.

``feeds``    the four sales feeds (columns, keys, parents) and Parquet readers
``landing``  reading landed CSV files by header name, and listing them
"""

from strata.sources.feeds import FEED_ORDER, FEEDS, Feed, feed, read_bronze_feed, read_feed, read_table, with_lineage

__all__ = ["FEED_ORDER", "FEEDS", "Feed", "feed", "read_bronze_feed", "read_feed", "read_table", "with_lineage"]
