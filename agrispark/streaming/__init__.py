"""Structured Streaming ingest jobs for the farm, soil and climate feeds."""
