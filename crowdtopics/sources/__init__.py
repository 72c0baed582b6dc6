"""Schemas, readers, stream sources and job output tables."""
