"""Incremental jobs on Structured Streaming.

Sources are folders of Parquet files read with ``readStream`` (a glob picks one table's files
when a folder holds several). Every query keeps a checkpoint, so a restart resumes after the
last committed batch. Sinks are written with ``foreachBatch`` into tables whose merge is
idempotent, so a batch replayed after a failure changes nothing.
"""
