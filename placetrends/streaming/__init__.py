"""Structured Streaming forms of the ingest and counting jobs.

Sources are folders of files read in arrival order. Every query keeps its
progress and state in a checkpoint folder on shared storage, so a restart
resumes after the last committed batch: file sinks commit each batch once,
and sinks that republish a whole result overwrite it per batch.
"""
