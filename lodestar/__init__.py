"""Recommendation and retrieval jobs on Spark.

The library answers "which catalogue items fit this request best?" for whole
tables and streams of requests, and keeps the conversation log and telemetry
around those requests: intake and validation of raw request bodies, scoring
by exact cosine similarity in blocked matrix products, top-k ranking,
display-ready responses, catalogue change feeds, admission, sessions and
trends, in batch and Structured Streaming.

Subpackages:

* ``sources``   - declared schemas and readers for the input tables.
* ``functions`` - column expressions (category groups, blank tests, vector
  maths, UTC calendar arithmetic).
* ``operators`` - DataFrame building blocks (intake, item vectors, blocked
  scoring, ranking, catalogue merge, per-key sequences, sketches).
* ``plans``     - whole jobs composed from the operators, one function per
  job, each taking a table folder.
* ``streaming`` - Structured Streaming forms of the jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
