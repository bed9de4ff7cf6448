"""Structured Streaming jobs: view-event publishing and the PV/UV stats feed."""
