"""Structured Streaming jobs that incrementally update stored tables from the live feed and incoming CSV files.

Records and their duplicates can arrive arbitrarily late, so no job uses a watermark: it would either drop
records or double-count them. State is kept on disk in RocksDB instead.
"""
