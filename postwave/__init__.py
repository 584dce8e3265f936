"""postwave: keyword post ingest, lake and summary analytics on Spark.

Saved search responses are validated, flattened and published as per-keyword
topic records; topic records are decoded, enriched and landed in a Parquet
lake; the lake is summarised into versioned summary tables and indexed for
term search.  Everything is expressed with Spark DataFrame, SQL and
Structured Streaming operators so the same code runs on a laptop and on a
large cluster.
"""

__version__ = "0.1.0"
