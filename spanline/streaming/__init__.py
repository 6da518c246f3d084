"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, because the catalogue must accept arbitrarily late updates. State therefore
grows with the number of distinct keys; use the RocksDB state store for long-running streams.
"""
