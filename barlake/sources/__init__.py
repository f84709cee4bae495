"""Readers: lake tables, the directory file, staged bar CSVs and JDBC tables."""
