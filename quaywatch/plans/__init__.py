"""Batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
tables also take `out_dir`, the warehouse root, which defaults to a new shared directory. Each
module has a companion `<module>_sql.py` with equivalent DuckDB queries used by the tests.
"""
