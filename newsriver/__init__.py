"""newsriver: article collection, enrichment and question answering on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
complete jobs over a folder of tables (``plans``) and Structured Streaming
runners (``streaming``).  Every job is expressed with the DataFrame API so
Catalyst can push filters into the scans, prune columns and pick join
strategies; Python runs inside tasks only where a built-in expression cannot
state the work (model scoring, keyword scoring, external calls).
"""

__all__ = ["session"]
