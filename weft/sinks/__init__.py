"""Writers: text, CSV, JSON, Parquet, partitioned layouts, tables, record files, JDBC and streams."""
