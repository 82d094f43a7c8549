"""Batch jobs that update persistent state. Each job is safe to retry after a failure."""
