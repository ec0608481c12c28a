"""Distributed query plans for operations whose naive implementation would bottleneck on a single task."""
