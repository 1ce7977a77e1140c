"""storelens: Spark-native analytics for an online shop's clickstream and orders.

The library turns four raw tables (web sessions, the pages viewed in them,
orders and order items) into traffic, conversion, experiment, funnel and
product reports.  Every report is a function from DataFrames to a DataFrame,
built only from Spark's own relational operators so that Catalyst can push
filters into the Parquet scans, prune columns and plan partial aggregation.

Layout:

* ``sources``   -- declared schemas, checked readers, cleaning loaders, sinks
* ``functions`` -- column expressions shared by reports (ratios, calendar
  parts, channel predicates, canonical paths)
* ``operators`` -- the reports themselves, one module per subject
* ``plans``     -- multi-step jobs: review runs, fact tables, batch merges
* ``streaming`` -- Structured Streaming versions of the live reports
* ``reports``   -- one ``(spark, data_dir)`` entry point per report
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
