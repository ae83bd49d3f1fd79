"""panelcast: a Spark-native engine for daily market panels.

It cleans raw open/high/low/close/volume deliveries into a current bars table,
derives lag and rolling features per series with window functions, reduces them by
sector, correlation or clustering, fits MLlib classifiers that predict the index's
next-session direction, and scores them with time-ordered validation. Every result
is a DataFrame.

Sub-packages:

* ``sources``   - table readers with declared schemas, and writers for result tables.
* ``functions`` - column expressions shared by the operators (safe ratios, labels).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - end-to-end jobs composed from the operators (cleaning, features,
  model runs, searches).
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
* ``jobs``      - one function per named query, taking ``(spark, base_dir)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
