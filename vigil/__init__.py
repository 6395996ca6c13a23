"""vigil: IT-operations monitoring analytics on Spark.

Device telemetry and logs become typed tables; host and network gauges are
derived over event-time windows, graded against changing thresholds and
condensed into alarm records; asset, alarm and work-order tables become
dashboard snapshots and daily reports.  Every operator is a plain
``DataFrame -> DataFrame`` function, so batch jobs and Structured Streaming
share one definition.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
