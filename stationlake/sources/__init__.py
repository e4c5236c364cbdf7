"""Readers, writers and stored tables. All paths are URIs accessible to Spark."""
