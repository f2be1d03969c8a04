"""Reusable DataFrame -> DataFrame steps of the procurement jobs."""
