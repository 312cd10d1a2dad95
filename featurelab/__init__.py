"""featurelab: ingestion, statistics, feature engineering and model training as Spark DataFrame jobs.

Every operator takes a DataFrame (or a path) plus column names and returns a DataFrame. Learned
operators reduce a table to a small model on the driver and apply it with column expressions or
stock ``pyspark.ml`` models, so table rows never pass through the driver.
"""

__version__ = "0.1.0"
