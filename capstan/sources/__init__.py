"""Readers and writers: capture tables, file archives, old CSV exports, media."""
