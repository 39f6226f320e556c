"""Batch jobs that ingest the receiver network's files and keep its tables up to date."""
