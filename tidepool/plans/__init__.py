"""End-to-end batch jobs, one module per kind of data work.

Each public query takes ``(spark, root)``, where ``root`` is a folder of
Parquet tables, and returns a DataFrame; each ``*_of`` transform takes and
returns DataFrames so it can run on any source, batch or stream.
"""
