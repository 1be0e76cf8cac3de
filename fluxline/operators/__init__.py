"""DataFrame operators: scoring, windows, ordered per-unit analysis, statistics."""
