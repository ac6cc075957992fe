"""Predefined queries with default settings, each a function of ``(spark, data_dir)``.

The data directory contains the Parquet tables ``readings``, ``new_readings``, ``csv_lines``,
``score_requests``, ``past_predictions``, ``training_runs`` and ``model_files``. Each query reads
its input tables in full and writes any intermediate output to a new path in the session's shared
checkpoint directory. Queries that can be expressed in SQL have a DuckDB reference implementation
in the corresponding ``*_sql`` module, and the tests compare the two.
"""
