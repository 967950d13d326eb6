"""linecraft: Spark jobs that turn raw text and delimited records into tables.

The package is organised by role:

* ``linecraft.functions`` - column expressions (field splitting, strict number
  parsing, tokenizing, line splitting, initial-letter buckets).
* ``linecraft.sources`` - readers and writers: line tables, typed delimited
  loads, catalog tables, text sinks, time-stamped run folders, ingest-once.
* ``linecraft.operators`` - reusable DataFrame operators: group leaders with
  ties, lookup semi joins, word counts, inverted indexes, keyed cells, counters.
* ``linecraft.plans`` - the end-to-end jobs over the raw tables.
* ``linecraft.streaming`` - the same jobs kept current with Structured Streaming.
"""

__version__ = "0.1.0"
