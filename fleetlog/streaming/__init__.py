"""Structured Streaming jobs: uplink ingest, presence spells and the live experiment report."""
