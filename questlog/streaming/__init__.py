"""Structured Streaming jobs over the unlock event feed and staged sync rows.

Sources are file streams over the table folders; every query keeps its
checkpoint and output under the shared work root (``spark.checkpoint.dir``),
so a restarted job resumes where it stopped and never emits a row twice.
"""
