"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables, or can reuse existing ones, also take ``out_dir``; without it they use
scratch storage. Each ``*_sql`` module holds DuckDB reference queries for the corresponding job
module. The tests compare their results with the Spark output.
"""
