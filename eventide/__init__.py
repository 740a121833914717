"""Keyed event-time analytics on Spark DataFrames.

The package turns raw event logs (ad impressions and clicks, page-click
messages, taxi rides and fares, text logs, shape items) into windowed
aggregates, stream joins, lateness reports, deduplicated and upserted
tables, timeout alerts and rule matches.  Every job is written with the
DataFrame API so that Catalyst plans it and the work is spread over the
cluster; Python code runs inside tasks only where user code is the point.

Layout:

* ``sources``   -- declared schemas, table readers, message and log decoders
* ``functions`` -- column expressions (money, time, geography, text)
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
* ``plans``     -- the named jobs, each a function of ``(spark, base_dir)``
* ``streaming`` -- Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
