"""fluxline: telemetry monitoring for power-plant units on Apache Spark.

The library decodes nested JSON readings landed from a message topic, scores
them against a weighted risk-rule catalogue, aggregates them in event-time
windows, forecasts limit crossings, raises throttled alerts and runs a
per-unit protective-action controller.  Every operator is a DataFrame
transformation, so the same code serves stored tables and, where noted,
Structured Streaming.
"""

__all__ = ["config", "session"]
