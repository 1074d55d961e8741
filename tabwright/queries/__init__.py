"""Jobs configured for a broadband provider's customer tables.

Each query takes a SparkSession and the folder containing the tables, and returns a DataFrame. Each ``<topic>_sql``
module is an independent DuckDB SQL reference implementation of ``<topic>``, for the results expressible in SQL.
"""
