"""Predefined queries. Each takes a SparkSession and the directory containing the Parquet tables.

Each module has a ``<module>_sql`` counterpart with reference queries in DuckDB SQL; the tests compare their results.
"""
