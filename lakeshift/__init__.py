"""lakeshift: dataset jobs and Spark application run monitoring, written as Spark DataFrame jobs.

Modules
-------
sources    reading and writing Parquet, ORC and CSV datasets, object-store addresses
operators  table operators: equality filters, counts, previews, samples, keyed reductions,
           and a skew-safe ordered scan used by the history queries
functions  column expressions: run verdicts, state validation, memory sizes, storage URIs,
           application-name rules, image versions
plans      end-to-end jobs over a folder of tables (people, app_status, app_specs, watches)
streaming  Structured Streaming versions of the jobs, with checkpoints and exactly-once sinks
session    recommended settings, the shared checkpoint folder and per-run work folders
cli        command-line entry points for the count, fetch and export jobs
testing    comparison of Spark results with DuckDB statements of them
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
