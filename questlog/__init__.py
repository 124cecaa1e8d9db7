"""questlog: game achievement and player progress analytics on Apache Spark.

The package turns raw platform payloads into one relational model, merges
sync rounds incrementally, resolves duplicate games and achievements, and
computes leaderboards, statistics, feeds and search for all players at once.

Subpackages:

* ``sources``   typed reads of the model tables, landed payload parsers,
  versioned table writes.
* ``functions`` column expressions shared by the jobs (rarity tiers, slugs,
  exact percentages, time helpers).
* ``operators`` reusable DataFrame building blocks: latest-row-per-key,
  consecutive-day islands, paging, keeper selection.
* ``plans``     the analytic and maintenance jobs.
* ``streaming`` Structured Streaming jobs over the event feed and staging.
"""

__all__ = ["session"]
