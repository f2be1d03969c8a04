"""Readers and writers: the Parquet archive, raw API pages, dataset metadata and the live API."""
