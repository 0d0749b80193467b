"""Fleet heating telemetry on Spark.

Ingests sensor sweeps, weather responses, mode requests and valve events for many
buildings, derives each building's control log (tick averages, operating mode,
setpoints, valve decisions, weather), and builds reports and two-hour-ahead
temperature forecasts from archived logs.  Every public function maps DataFrames
to DataFrames; nothing is collected to the driver.
"""

__all__ = ["session"]
