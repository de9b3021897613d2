"""Readers and writers. Published data is never overwritten or deleted."""
