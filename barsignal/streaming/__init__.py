"""Structured Streaming jobs that incrementally update stored tables.

These jobs accept arbitrarily late data, so they use no watermark. Their state is stored in
Parquet tables next to the stream's checkpoint, so it is not limited by executor memory.
"""
