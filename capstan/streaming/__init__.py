"""Structured Streaming versions of the ingest and monitoring jobs.

Streams read capture files as they land.  ``replay`` turns a stored capture
table into such a file stream, one day folder after another, for backfills
and tests.
"""
