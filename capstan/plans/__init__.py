"""Runs over a folder of capture tables: each function takes ``(spark,
data_dir)``, reads the tables it needs, chains the operators and writes the
tables its job maintains.  ``sql/`` holds equivalent DuckDB SQL for most of
them, used by the tests."""
