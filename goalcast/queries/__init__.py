"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that run a job use a new output path under the shared checkpoint directory. Where a query can be expressed
in plain SQL, the equivalent DuckDB SQL is defined alongside it, and tests verify that their results match.
"""
