"""End-to-end pipelines over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)``, reads the tables it needs, writes to a new
directory under ``spark.checkpoint.dir`` and returns the result as a DataFrame. The input directory
is never modified. The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
