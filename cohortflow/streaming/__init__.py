"""Structured Streaming jobs over the event log read in arrival order.

Every job keeps its progress in a checkpoint folder and writes through an exactly-once
path: Spark's file sink, or a ``foreachBatch`` that overwrites the output of its own
batch id, so a replayed batch replaces what it wrote instead of adding to it.
"""
