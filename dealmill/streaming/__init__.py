"""Streaming jobs that update tables incrementally instead of rebuilding them.

Jobs that mirror a batch table use no watermark, because late rows must never be dropped.
The product event jobs keep their history in stored tables and read back only the months affected by
a batch. The deal and lead jobs keep one small entry per key in Spark's state store.

The session, stalled deal and follow-up jobs use event time instead. Their watermarks determine when a
result is final, and their state holds only results that can still change. Late rows are stored separately.
"""
