"""Predefined queries. Each takes a SparkSession and a ``Dataset`` folder and returns one DataFrame.

Queries that write tables use a scratch warehouse. To persist the tables, call the underlying job directly.
"""
