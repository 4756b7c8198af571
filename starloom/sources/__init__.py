"""Readers and writers.

``files``      JSON trees, JSON lines, CSV (header or positional), delimited
               gzip text, per-run slices, Parquet and CSV sinks
``log_lines``  validation and typing of raw JSON activity-log lines
``tickets``    typed loading of ';'-delimited ticket extracts
"""
