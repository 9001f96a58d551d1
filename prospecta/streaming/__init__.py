"""Structured Streaming jobs: landing archives as they arrive, and the latest state of
every establishment from a stream of registry rows."""
