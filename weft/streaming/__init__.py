"""Structured Streaming helpers: replaying tables as landed files, per-batch work, state, sinks."""
