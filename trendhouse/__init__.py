"""Trending-video analytics warehouse on Spark.

Loads landed CSV video records and JSON category documents, cleans and
shreds them, models them as a star schema (calendar, category and video
dimensions around a snapshot fact), keeps that schema current with keyed
upserts and type-2 history, checks its quality and serves ranking and
engagement reports. Every step is a DataFrame function, so the same code
runs as a batch rebuild, as a loop of incremental batches, or inside a
Structured Streaming ``foreachBatch``.
"""

__all__ = ["session"]
