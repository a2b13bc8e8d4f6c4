"""Incremental versions of the reporting and backfill jobs (Structured Streaming).

Each job reads one or more feeds (folders that receive Parquet files), keeps its progress
and operator state in checkpoints under the shared folder, and maintains its result as a
change log partitioned by micro-batch. ``claimsmith.streaming.jobs`` runs a job over what
its feeds hold now and returns the result table as it then stands; calling it again after
more files arrive resumes from the saved progress.
"""
