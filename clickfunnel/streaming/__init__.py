"""Structured Streaming versions of the daily jobs.

Both jobs read their log as a file stream, checkpoint their progress, and write
each micro-batch with ``foreachBatch`` into a folder named by the batch id.
Spark replays an unfinished batch under the same id after a restart, and the
replay overwrites that folder, so every line is counted exactly once however
the stream is cut and however often the query is stopped.
"""
