"""Declared schemas and reads of the input tables (Parquet, JDBC, parameterised SQL)."""
