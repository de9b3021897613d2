"""Batch jobs that ingest files and keep stored tables and published outputs up to date."""
