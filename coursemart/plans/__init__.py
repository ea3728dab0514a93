"""Batch jobs and the queries that run them against a directory of tables."""
