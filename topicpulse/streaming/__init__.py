"""Structured Streaming jobs: feed publication, archiving, live boards, minute volume, dedup.

Every job takes a streaming DataFrame, output folders, a checkpoint folder and a trigger;
sinks are Spark's exactly-once file sinks or ``foreachBatch`` writes keyed by batch id,
so a restart from the checkpoint never writes a row twice.
"""
