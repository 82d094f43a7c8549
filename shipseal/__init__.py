"""Spark jobs to reconcile build manifests, publish signed releases exactly once and audit the release history."""

__version__ = "0.1.0"
