"""Structured Streaming jobs. Each stores its tables and checkpoint in one state folder."""
