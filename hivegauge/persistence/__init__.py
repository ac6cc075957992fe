"""I/O for small files, Parquet tables and scratch space on Spark-accessible file systems."""
