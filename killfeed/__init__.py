"""Battle-royale match telemetry analytics on Spark.

The library turns per-player match records and death logs into weapon, outcome,
leaderboard, anomaly and map-hotspot results. Every analysis is a function from
DataFrames to a DataFrame built from Spark's own operators, so Catalyst can push
filters into the Parquet scan, prune columns and pick the join strategy.

Layout:

- ``killfeed.functions``: column expressions shared by the analyses.
- ``killfeed.sources``: typed table loading, comma-text and Ctrl-A text
  readers, landing-line parsing, and result-table sinks.
- ``killfeed.operators``: the analyses themselves (DataFrame in, DataFrame out).
- ``killfeed.plans``: jobs that load the tables, run analyses, perform the
  writes a job owes and return its result.
- ``killfeed.streaming``: Structured Streaming versions of the ingest and
  alerting jobs.
"""

__version__ = "0.1.0"
