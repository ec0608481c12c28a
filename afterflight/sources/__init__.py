"""Readers and writers for files, uploads, databases and persistent tables."""
