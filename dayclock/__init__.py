"""dayclock: daily sensor-reading analytics on Apache Spark.

Raw readings (``sensor_id|epoch_seconds|value`` text) are parsed, judged
against one shared event-time clock, grouped into per-sensor tumbling windows
and summarised (count, lowest and highest reading with their seconds, sum,
mean). Readings whose window has already closed are diverted to a late log.
Results are published as text feeds, stored as partitioned time series and
served back as series lookups, JSON bodies and dashboard panels.

Every job is a DataFrame plan: batch and streaming share the same operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
