"""eventide: event ingestion and traffic analytics on Spark DataFrames.

Every job is a DataFrame -> DataFrame function that Catalyst plans end to end:

* ``operators``  - ingest verdicts, dedup, windows, log codecs, archive, traffic,
  metrics and trace operators.
* ``functions``  - reusable Column builders (Avro framing, JSON scanning,
  IPv4 ranges, time floors, quantiles).
* ``sources``    - readers for the landed tables and the writers (sinks) that
  keep the archive and count tables up to date idempotently.
* ``plans``      - whole jobs over a data folder, composed from operators.
* ``streaming``  - the same jobs as Structured Streaming queries with
  checkpointed state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
