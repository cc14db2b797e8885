"""strata: warehouse modelling and product analytics on Apache Spark.

Reusable DataFrame and Structured Streaming operators for cumulative tables,
type-2 slowly changing dimensions, property graphs, activity bitmaps, reduced
monthly facts, growth accounting, retention, funnels, rolling metrics,
experiment readouts, table layout and clickstream windows and sessions.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune, push down and plan it.  The
``strata.plans`` modules bind the operators to concrete tables and write the
partitioned outputs a daily or yearly job keeps.
"""

__version__ = "0.1.0"
