"""Readers, ingestion jobs and writers."""
