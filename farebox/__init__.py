"""farebox: taxi-trip and indicator analytics on Spark.

The package loads monthly trip files into tables with repeatable merges, builds
staging, fact and summary models, runs data-quality checks and computes
event-time windows over a trip message stream. Every job is expressed with the
DataFrame, SQL and Structured Streaming APIs so that Catalyst plans it and the
work spreads over the cluster.

Sub-packages:

* ``sources``   - readers for Parquet, CSV, JSON pages and landed files.
* ``functions`` - Column expressions (fingerprints, URL parts, buckets, ...).
* ``operators`` - DataFrame operators: relational helpers, reshaping,
  incremental merges, table writers and data checks.
* ``streaming`` - message publishing, parsing and windowed aggregations.
* ``plans``     - the end-to-end jobs over the trip and indicator tables.
"""

__version__ = "0.1.0"
