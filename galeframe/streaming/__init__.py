"""Structured Streaming jobs: observation feed ingest, forecast alerting and forecast issue."""
