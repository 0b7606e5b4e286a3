"""Structured Streaming jobs that incrementally update stored results as log lines arrive.

Late data is never dropped, and results are independent of batching, arrival order and restarts.
"""
