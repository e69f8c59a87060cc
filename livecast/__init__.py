"""Spark analytics for a collector of live broadcasts.

The collector polls a live-broadcast directory every couple of minutes,
keeps the broadcasts that carry a chosen tag, and stores the moment each
broadcast ends. This package turns those raw inputs into curated tables
and analyses, entirely as Spark DataFrame jobs:

* ``functions`` - column expressions: tag rules, text parsers, UTC helpers.
* ``sources``   - readers and writers: parquet tables, mixed-header daily
  CSV files, stored JSON responses, stored tables.
* ``operators`` - DataFrame -> DataFrame building blocks (curation,
  session detection, time series, coverage metrics, profiles, fetches).
* ``plans``     - the named jobs, each a function of ``(spark, root)``
  where ``root`` is the folder holding the input tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

from livecast.config import TARGET_TAG_ID, TAG_WORD

__all__ = ["TARGET_TAG_ID", "TAG_WORD"]
