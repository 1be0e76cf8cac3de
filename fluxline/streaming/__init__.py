"""Structured Streaming forms of the operators: sources, sinks and per-unit state."""
