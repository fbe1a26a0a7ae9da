"""Coverage analytics for hardware verification on Apache Spark.

A *run* records the change in a coverage *bin*'s hit rate after running a test *seed* against it.
The library identifies high-priority, under-covered bins and recommends the next seed to run for each.
"""

__version__ = "0.1.0"
