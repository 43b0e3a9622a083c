"""Predefined queries. Each takes a Spark session and the folder containing the input tables.

Queries that publish tables write to a new scratch store; call the underlying job to choose the output folder.
Queries that can be expressed in SQL have an accompanying constant with a DuckDB reference implementation, written
for clarity rather than scalability. The tests compare the two results.
"""
