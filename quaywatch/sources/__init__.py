"""Data sources and sinks: schemas, input readers and Parquet tables."""
