"""Content Lake: a PySpark engine for feeds of published news content.

It detects new and changed items in landed API pages, lands them as bronze
JSON lines and silver Parquet, enriches current items with keywords, a topic,
publication dates and named entities (gold), loads a star schema with
repeatable upserts, and answers analytical questions over it. Every step is a
DataFrame job, so the work is partitioned and shuffled by Spark.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
