"""absentia: dated episodes and explained absences on Spark.

The library turns repeated status reports (published injury lists) and
participation records (per-match player statistics) into dated episodes and
explained absences.  Every step is a DataFrame -> DataFrame or Column -> Column
function, so Catalyst plans the whole chain and the caller decides what to
store.

Sub-packages:

* ``functions``  - scalar Column expressions (names, dates, ratios, flags) and
  the one Python helper that tokenises HTML tables.
* ``operators``  - reusable DataFrame operators: gaps and islands, the
  interval-containment join, table extraction, schema-driven cleaning, audits
  and summaries.
* ``sources``    - scans of stored tables and page captures, and the sinks
  (append, create-only, replace, JDBC).
* ``plans``      - end-to-end jobs that read a folder of tables and return the
  finished DataFrame.
* ``streaming``  - Structured Streaming versions of the ingest and episode jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
