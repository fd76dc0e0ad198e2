"""reelframe: movie-catalogue loading, key-value labels, catalogue reports and run-log analytics on Spark.

Every operation is a function from DataFrames to a DataFrame, built from Spark's own expressions, so the
optimizer prunes columns, pushes filters to the scan and picks join strategies from runtime sizes.
"""

__version__ = "0.1.0"
