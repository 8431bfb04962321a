"""Streaming jobs that update tables incrementally as Parquet files arrive.

Late rows are never dropped, and results do not depend on arrival order or micro-batch boundaries.
That rules out watermarks, and without them Spark's built-in streaming state would grow without
bound. Each job therefore keeps its state in Parquet tables, stored under the same location as its
checkpoint.
"""
