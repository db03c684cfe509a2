"""Structured Streaming jobs that update stored tables with exactly-once semantics.

Each ``start_*_stream`` function starts a query and returns it. Without an ``interval`` the query
processes the available data and stops; with one it keeps running. A query restarted on the same
directory resumes from its checkpoint.
"""
