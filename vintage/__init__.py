"""vintage: incremental analytics on revisable hourly readings, built on Apache Spark.

A reading is keyed by ``(city, obs_time)`` and versioned by ``ingested_at``.  The
library keeps the newest version of every reading, merges increments into a
silver table, rolls readings up by UTC day, checks data quality and publishes to
a serving table.  Every step is a DataFrame-to-DataFrame function; input and
output paths are always arguments.
"""

__all__ = ["schemas"]
