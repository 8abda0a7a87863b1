"""dormkit: load, validate and report on rooms and the students who live in them, on Spark.

The package turns landed JSON records into typed, constraint-checked ``rooms`` and ``students``
tables and computes the dormitory reports (occupancy, youngest rooms, widest age spread, mixed-sex
rooms) with Spark's DataFrame API, so the same code runs on a laptop and on a cluster.

Layout:

- ``functions``: column expressions (calendar age, value typing rules).
- ``sources``: readers for stored tables and landed JSON records.
- ``operators``: reports, validations, ordering helpers and quantiles.
- ``plans``: multi-step jobs (full, incremental and resumable loads; the whole report run).
- ``sinks``: JSON-array and XML document writers.
- ``streaming``: the streaming loader and the reports it keeps current.
- ``sql``: the four reports as SQL files and a runner for user SQL.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
