"""Structured Streaming jobs that keep the service's views current.

Each job follows a folder of Parquet files as a stream with a declared schema
and keeps a checkpoint.  Its views and tables are keyed tables: each
micro-batch publishes only the rows it changes as a delta named by its batch
id; older deltas are merged with each other.  A replayed batch finds its delta
already published and does nothing, so a stop and restart from the checkpoint
neither loses nor repeats work.  Late events are never dropped: no watermark
discards state.
"""
