"""gaugeline: clickstream and meter time-series jobs on Spark.

Two domains share one package:

* clicks -- comma-separated click messages land on a topic, are decoded,
  upserted into a keyed click store and rolled up by URL and country;
* meters -- irregular sensor readings become one dense, forward-filled row per
  meter and 15-minute slice, with differences and rolling statistics, loaded
  span by span from a checkpoint.

Everything is expressed with DataFrame, SQL and Structured Streaming
operations; see ``gaugeline.plans`` for runnable jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
