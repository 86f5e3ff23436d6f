"""Structured Streaming jobs: continuous page ingest and continuously
maintained staging state and daily counts."""
