"""Structured Streaming jobs: continuous ingest, continuous sensors and the
continuously maintained current levels."""
