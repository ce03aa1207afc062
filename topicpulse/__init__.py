"""topicpulse: Spark-native analytics for streams and archives of social posts.

Posts are routed to configurable topics by keyword, then counted, ranked and scored:
sliding-window leaderboards of words, hashtags and most-followed authors, per-minute
and per-hour topic volume, refreshed interaction counters and author engagement.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's built-in
column expressions, so the same code runs in batch jobs and in Structured Streaming.
"""

__version__ = "0.1.0"
