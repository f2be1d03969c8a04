"""Structured Streaming forms of the refresh and ingestion jobs.

Each job reads arrivals (fetched rows, raw API responses) from a landing folder with Spark's file
source, keeps its progress in a checkpoint folder, and can be stopped and restarted without
losing or repeating an arrival.
"""
