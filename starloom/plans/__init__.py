"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write output also take a ``target`` warehouse directory, which defaults to a new directory
under the cluster's shared checkpoint directory. Each ``*_sql`` module holds the DuckDB reference
queries for the corresponding job module, which the tests compare job results against.
"""
