"""brewlake: a Spark-native batch ELT and data-quality library for paged directory feeds.

The package ingests paged JSON feed responses into dated snapshots, conforms them to a
fixed raw schema, builds typed staging, cleaned and mart layers, and validates every
layer with declarative checks evaluated as distributed aggregates.

Subpackages:

* ``functions`` -- column expressions (text normalisation, strict parsing, rounding, JSON).
* ``operators`` -- schema-generic DataFrame operators (dedupe, profiles, checks, sketches).
* ``sources``   -- feed pages, snapshots and raw-table loaders and sinks.
* ``plans``     -- the brewery directory layers, reports and the end-to-end run.
* ``streaming`` -- Structured Streaming versions of ingestion, the mart and quality counts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
