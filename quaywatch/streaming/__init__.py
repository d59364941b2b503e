"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job processes new data since its checkpoint, updates its tables and returns their contents.
Restarting with the same `out_dir` resumes from the checkpoint. Late data is never dropped, so
there are no watermarks; state is stored off-heap in RocksDB.
"""
