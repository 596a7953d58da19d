"""Structured Streaming jobs that incrementally update stored tables.

Notes can arrive months late and must still be processed, so no job uses a watermark. Each job
takes a streaming DataFrame and returns the started query. Checkpoints are stored in the lake and
batch writes are idempotent, so a restart neither loses nor duplicates data.
"""
