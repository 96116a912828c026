"""Structured Streaming jobs over arriving flows, capture lines and verdicts.

Every job keeps its progress in a checkpoint folder and writes to sinks that stay exact
when a micro-batch is replayed after a failure: Spark's file sink (committed through its
metadata log) or ``foreachBatch`` writes that replace a folder named by the batch id.
"""
