"""agrispark: Spark jobs for farm, soil, climate and sensor data.

The package turns raw agricultural message feeds and sample sheets into keyed
tables, profiles and summarises them, builds the tables behind the usual
distribution plots, and trains and evaluates yield and crop models with MLlib.

Layout:

* ``functions`` -- column expressions: lenient number parsing, derived ids,
  exact decimal rounding, JSON messages.
* ``sources`` -- readers and writers: message feeds (Kafka or files), the
  soil sample sheet, delimited text, split and model folders.
* ``operators`` -- schema-generic DataFrame operators: line parsing, cleaning,
  keyed state, distributed ranks and quantiles, profiling, distributions,
  correlation, features, models and metrics.
* ``streaming`` -- the three ingest jobs as Structured Streaming queries.
* ``plans`` -- the farm analysis and crop recommendation jobs, one function
  per report, each taking ``(spark, data_dir)``.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (pandas batch functions, foreachBatch
# writers) are shipped by value, so executors need not have this package
# installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
