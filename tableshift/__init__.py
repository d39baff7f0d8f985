"""tableshift: move tables between environments with Spark and verify what arrived.

The package is organised by what the code does:

* ``sources``    where rows live: environments, versioned table directories, JDBC and the
                 exported control tables (registry, catalog, schedules, history, logs).
* ``functions``  column expressions reused across jobs (JSON calendar tests, size text,
                 row estimates, log-line classification).
* ``operators``  DataFrame-in, DataFrame-out building blocks: copies, load rules, counts,
                 dense numbering, skew-safe ordered scans, dependency-graph iteration.
* ``plans``      the named jobs a data team runs over the exported tables.
* ``streaming``  the same log and history outcomes kept current with Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
