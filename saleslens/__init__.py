"""saleslens: transaction-level retail sales analytics on Spark.

The library profiles and cleans raw sales lines, derives per-line
features, and computes the dashboard reports (KPIs, trends, products,
geography, channels, customers, payments, fulfillment) as lazy Spark
DataFrames.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst prunes columns,
pushes filters into the Parquet scan and plans the shuffles.

Sub-packages:

* ``functions`` - column expressions (labels, exact rounding, calendar)
* ``sources``   - table readers, the CSV-drop parser, report storage
* ``operators`` - cleaning, features, profiling, reports and insights
* ``plans``     - end-to-end jobs: preparation, export, request serving,
  file merging and restartable loading
* ``streaming`` - Structured Streaming jobs over arriving file drops
* ``jobs``      - one entry per named query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
