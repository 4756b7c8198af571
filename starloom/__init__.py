"""starloom: dimensional ETL and analytics for music-streaming data on Apache Spark.

The package turns raw activity logs, a song catalog, daily chart files, stored
metadata-search answers and ticket extracts into star schemas, query-shaped
lookup tables, data-quality reports and incremental (streaming) loads.  Every
builder is a function from DataFrames to a DataFrame, so Catalyst plans each
output table as one lazy query; I/O stays at the edges (``sources``).

Subpackages
-----------
functions   column expressions (time parts, keys, text cleaning, JSON hits)
operators   generic table operators (first-per-key, surrogate ids, load modes,
            quality checks)
sources     readers and writers for the raw inputs and finished tables
plans       table builders and the end-to-end jobs composed from them
streaming   Structured Streaming ingest and incremental maintenance
"""

__version__ = "0.1.0"
