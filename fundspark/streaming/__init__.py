"""Structured Streaming versions of the incremental jobs.

Sources are folders where loads arrive as Parquet files (processed in file
order).  Progress lives in a checkpoint location, so a stopped job resumes
where it left off; every sink write is idempotent, so a micro-batch that is
replayed after a failure changes nothing.
"""
