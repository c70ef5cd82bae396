"""Jobs, organised by subject area.

In each package, the modules transform DataFrames and star schemas, while `jobs.py` provides the entry
points, which take a SparkSession and the data directory. `sql/` contains equivalent DuckDB queries; the
tests compare the results of both implementations.
"""
