"""Batch jobs: read and validate inputs from paths, publish tables and report row counts."""
