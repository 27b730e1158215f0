"""thermoline: sensor-telemetry ingest and reporting on Spark.

The package decodes temperature messages in four wire formats (space- and
comma-separated lines, JSON objects, and timestamp-prefixed envelopes), sets
malformed ones aside with a reason, stamps them into a time-series readings
table, archives raw JSON documents, derives record keys and event-time
buckets, and keeps per-sensor counts, extremes and threshold reports current.
The same column expressions serve batch DataFrames and Structured Streaming.

Layout:

* ``functions``  - column-expression helpers (number parsing, keys, JSON docs)
* ``sources``    - table and stream readers with declared schemas
* ``operators``  - DataFrame -> DataFrame transformations (decode, reports, ...)
* ``streaming``  - micro-batch sinks, ingest pipelines, running aggregates
* ``plans``      - end-to-end jobs that read a table folder and return a result
"""

__version__ = "0.1.0"
