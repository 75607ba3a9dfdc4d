"""Structured Streaming jobs.

Each job consumes a folder of incoming Parquet files and maintains incremental tables in its output
folder. When restarted with the same folders, it resumes from its checkpoint. No job uses a watermark:
all table merges are order-independent, so each row is counted exactly once, even if it arrives late
or is delivered more than once.
"""
