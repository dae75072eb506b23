"""starboard: review analytics on Spark.

Lazy DataFrame-in, DataFrame-out analyses of a large book-review corpus:
volumes, leaderboards of reviewers and books, star-rating buckets, the best
rated among popular books and the most polarised ones, for all time and per
year; plus ingestion of a raw JSON Lines feed, moderation takedowns, data
audits, approximate leaderboards and incrementally maintained streaming
results.  Everything runs as built-in Spark SQL expressions, joins,
aggregates and windows, so Catalyst plans it and it scales with the cluster.
"""

from starboard.config import session_work_dir, build_session

__all__ = ["session_work_dir", "build_session"]
