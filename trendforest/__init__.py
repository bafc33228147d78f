"""trendforest: exposure-and-outcome studies on regional, year-by-year data, on Spark.

The library turns raw per-state mortality files and annual air-quality summaries into a
labelled county-year table (did the mortality rate rise the next year?), trains and
cross-validates random forests on it with MLlib, and evaluates scored rows.  Every step is a
function from DataFrames to DataFrames, so Catalyst plans a whole preparation as one job and
nothing but small summaries ever reaches the driver.

Packages:

* ``sources``   - declared schemas, readers and writers (Parquet, CSV, text).
* ``functions`` - column expressions: join keys, strict number parsing, keyed random draws.
* ``operators`` - filters, the year-neighbour panel, joins, aggregates, sampling, features,
  forests and evaluation metrics.
* ``plans``     - whole preparations and studies composed from the operators.
* ``streaming`` - incremental ingestion of arriving air-quality files.
* ``jobs``      - ready-made jobs of ``(spark, data_dir)`` over the standard table layout.
"""

__version__ = "0.1.0"
