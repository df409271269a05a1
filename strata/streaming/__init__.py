"""Structured Streaming versions of the ingest, the layers, gold 1 and the audit."""
