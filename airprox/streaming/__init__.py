"""Structured Streaming jobs: incremental detection and live monitors."""
