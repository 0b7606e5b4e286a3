"""Compact summaries of the logs: approximate aggregates, a sample and a search index."""
