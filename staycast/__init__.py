"""staycast: Spark jobs over hotel stays and daily hotel weather.

The package answers questions about dated intervals (stays, from check-in to
check-out) and daily measurements (weather readings per hotel) with the
DataFrame API. Functions build plans; those that need row counts or a
checkpointed step run small jobs while doing so.

Modules:

* ``functions``  column expressions: strict date parsing, calendar parts, visits.
* ``sources``    reading sources, loading catalog tables, exporting Parquet.
* ``operators``  reusable building blocks: skew-aware wide join, top-k,
  quality checks, de-duplication and upserts.
* ``plans``      the reports and the scheduled batch job.
* ``streaming``  the same reports and loads over sources that keep arriving.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
