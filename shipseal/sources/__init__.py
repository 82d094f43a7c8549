"""Readers and writers for input tables, file formats, stored tables and scratch space."""
