"""tickvault: a Spark-native pipeline for per-instrument price time series.

It lands batch messages of one-minute bars in a write-once lake, cleans them
into features in a day-partitioned warehouse, trains boosted-tree forecasters
with Spark ML, forecasts the next price from a live tick stream, and answers
the serving queries (latest point, recent history, actual against predicted).

Every operator is keyed by ``series`` (the instrument), so one job handles any
number of instruments. The layout:

* ``sources``   - table readers with declared schemas and topic streams
* ``functions`` - column expressions: timestamp text, tick and batch codecs
* ``operators`` - DataFrame -> DataFrame building blocks
* ``sinks``     - write-once lake, warehouse overwrite, keyed appends, topics
* ``models``    - training rows, the split, boosted trees, the lookback model
* ``streaming`` - stateful lookback windows and the live forecasting job
* ``plans``     - the named queries and jobs, each a function of
  ``(spark, data_dir)`` that reads the tables under ``data_dir``
"""

__version__ = "0.1.0"
