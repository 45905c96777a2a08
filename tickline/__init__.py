"""tickline: ordered event data on Spark.

Batch DataFrame operators and Structured Streaming jobs for web-traffic
analysis, count windows over a record topic, sensor coherence checks,
heartbeat liveness, series smoothing and per-key throttling.

Every operator takes and returns a DataFrame; column names are parameters.
``tickline.plans`` wires the operators to a folder of Parquet tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "runtime"]
