"""Jobs: each takes a SparkSession and a data folder holding the stored logs
(``prints``, ``taps``, ``pays``, ``landing_lines``, ``feature_exports`` as
Parquet) and returns a DataFrame. Reference SQL beside a job states the same
result for DuckDB over the stored tables, for testing.
"""
