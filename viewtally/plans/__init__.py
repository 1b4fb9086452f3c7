"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query that runs a job writes to a new directory under ``spark.checkpoint.dir`` and reads its result back
from there. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query provides a simple
DuckDB reference implementation, and the tests compare the two.
"""
