"""Structured Streaming forms of the jobs.

Every stream keeps its progress in a checkpoint and writes each micro-batch to
a folder named by its batch id, replacing that folder when the batch is
replayed after a failure, so output is written exactly once per batch.
"""
