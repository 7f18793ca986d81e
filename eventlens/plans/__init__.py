"""Ready-made queries over a folder of tables.

Each query function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame.  Where a plain SQL statement states
the same result, it sits beside the function as a constant named for what it
computes; the tests run it on DuckDB over the same Parquet files and compare.
"""
