"""crease: Spark jobs that turn season statistics, auction sales, taxi trips and
experiment-tracking tables into careers, feature tables, models and monitored
predictions.

Every public job is a function of DataFrames, or of ``(spark, root)`` where ``root``
is a folder holding one Parquet table per name (``<root>/<name>.parquet``).
"""

__version__ = "0.1.0"
