"""Writers: CSV, per-symbol CSV folders, partitioned catalog tables and JDBC."""
