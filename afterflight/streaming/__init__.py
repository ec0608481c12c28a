"""Structured Streaming jobs that incrementally update features, totals and alerts from incoming delivery lines."""
