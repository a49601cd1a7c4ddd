"""Structured Streaming jobs: the detector, trend reports and feed ingestion."""
