"""Structured Streaming versions of the ingest and scoring jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch exactly once: appends go through Spark's file sink (its commit
log makes replays invisible), and upserts write one committed folder per
batch id, so a batch replayed after a restart is recognised and skipped.
"""
