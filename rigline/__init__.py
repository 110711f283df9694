"""rigline: trailer-telemetry analytics on Spark.

Positions, braking frames, heartbeats and dimension tables go in; position
facts, odometers, trips, tyre and sensor health, safety infractions, brake
performance scores and partner reports come out.  Every job is a plain
``DataFrame -> DataFrame`` composition of Spark operators; Python workers are
used only for the sequential trip state machine and the rolling robust
regression.
"""

__version__ = "0.1.0"
