"""Structured Streaming queries that incrementally update stored results.

Each `start_*` function returns a running query that can be stopped and restarted on the same output directory
without losing or duplicating rows. With an `interval`, such as '1 minute', it runs until stopped; otherwise it
processes the available data and terminates. Late data is never dropped, so no watermarks are used.
"""
